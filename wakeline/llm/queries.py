"""Predefined corpus queries. Each takes a session and a data directory, and processes full tables and full texts.

The tables are `documents`, `labels`, `benchmark`, `embeddings` and `pages`. Queries that train a model hold out one
fold of the ids, so their output can also be used for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from wakeline.llm.decontamination import find_leaks, split_questions_and_answers
from wakeline.llm.embedding_duplicates import group_similar_vectors
from wakeline.llm.html_text import extract_main_text
from wakeline.llm.language_id import identify_languages, train_language_automata
from wakeline.llm.language_model import score_documents, train_language_model
from wakeline.llm.packing import pack_pieces, tokenize_pieces
from wakeline.llm.sampling import assign_fold
from wakeline.llm.secret_scan import PATTERN_KINDS, scan_secrets
from wakeline.llm.simhash import group_near_duplicates
from wakeline.llm.toxicity import mark_spans_from_labels, score_toxicity, train_toxicity
from wakeline.sources.tables import load_table

TOXICITY_THRESHOLD = 0.7


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the labels of four fifths of the documents."""
    documents = load_table(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 5) == 0
    predictions = identify_languages(
        documents, train_language_automata(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of the regex-only matches."""
    return scan_secrets(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        sha2(_format_spans(_filter_spans_by_kind(*PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and benchmark item it contains. Uncontaminated documents are omitted."""
    items = split_questions_and_answers(load_table(spark, data_dir, "benchmark"))
    return find_leaks(load_table(spark, data_dir, "documents"), items)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document log10 probabilities under a model trained on six of seven folds and a unigram baseline."""
    documents = load_table(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 7) == 2
    model = train_language_model(documents.filter(~held_out))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in 2,048-token sequences, with a checksum in place of its token ids."""
    pieces = tokenize_pieces(load_table(spark, data_dir, "documents"))
    return pack_pieces(
        pieces.select(
            "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32")
        )
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count at a cosine threshold of 0.9, its duplicate group, and whether to keep it."""
    return group_similar_vectors(load_table(spark, data_dir, "embeddings"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity and toxic spans with a model trained on two thirds of the labels."""
    documents = load_table(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 3) == 1
    examples = mark_spans_from_labels(
        documents, load_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(documents, train_toxicity(examples)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "spans",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id among its direct or transitive near duplicates."""
    groups = group_near_duplicates(load_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(
        load_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
