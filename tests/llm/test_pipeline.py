import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf, lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import DOCUMENT_SCHEMA, generate_text
from tests.support import assert_rows_equal, make_df
from wakeline.llm.tokens import get_default_vocabulary

SCHEMA = f"{DOCUMENT_SCHEMA}, lang string, source string, n_chars bigint"
CONFLICTING_COLUMNS = (
    "score",
    "fingerprint",
    "component_id",
    "item_id",
    "spans",
    "length",
    "offset",
)


@pytest.fixture(autouse=True)
def unset_what_stages_set(spark):
    original_conf = spark.conf.getAll
    yield
    for key in spark.conf.getAll.keys() - original_conf.keys():
        spark.conf.unset(key)


@pytest.fixture
def tables(spark, tmp_path):
    def write_tables(document_rows, benchmark_rows):
        corpus = make_df(spark, document_rows, SCHEMA).selectExpr(
            "*", *[f"'other' AS `{name}`" for name in CONFLICTING_COLUMNS]
        )
        corpus.write.parquet(str(tmp_path / "documents.parquet"))
        make_df(spark, benchmark_rows, "item_id bigint, text string").write.parquet(
            str(tmp_path / "benchmark.parquet")
        )
        return corpus

    return write_tables


def test_each_stage_processes_previous_stage_output(spark, tmp_path, tables):
    rng = random.Random(1)
    clean_texts = [
        generate_text(rng, 30_000),
        *[generate_text(rng, 50) for _ in range(9)],
    ]
    benchmark_text = generate_text(rng, 40)
    # The password is synthetic test data.
    texts = [
        *clean_texts,
        None,
        "",
        "123",
        f"{clean_texts[0]} ka",
        clean_texts[1],
        f"ri {benchmark_text}",
        "ka sto ven password=karisto dal gru",
    ]
    rows = [
        (doc_id, text, "north" if doc_id != 3 else None, None, None)
        for doc_id, text in enumerate(texts)
    ]
    docs = corpus = tables([*rows, rows[2]], [(1, benchmark_text), (2, None)])

    retained_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == corpus.dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        retained_ids_by_stage.append(
            sorted({row.doc_id for row in docs.collect()} - set(range(10)))
        )
    assert retained_ids_by_stage == [[13, 14, 15, 16], [15, 16], [16], [16], [16]]

    tokens_by_doc = {}
    tokenizer = Tokenizer.from_file(get_default_vocabulary())
    for piece in docs.orderBy("doc_id", "piece").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    assert [
        tokenizer.decode(token_ids[:-1]) for token_ids in tokens_by_doc.values()
    ] == [*clean_texts, "ka sto ven [REDACTED] dal gru"]


def test_empty_tables_pass_through_all_stages(spark, tmp_path, tables):
    tables([], [])
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), [])


def test_stage_limits_arrow_batch_bytes_for_long_texts(spark):
    @arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    docs = spark.range(2000, numPartitions=1).selectExpr(
        "id AS doc_id", "id || repeat(' word', 1200) AS text"
    )
    batch_sizes = (
        corpus_pipeline.mask_secrets(spark, docs, "")
        .select(batch_bytes("text"))
        .collect()
    )
    assert len(batch_sizes) == 2000 and max(batch_sizes)[0] < 4 << 20


def test_run_respects_configured_buffer_sizes_and_restores_session_conf(
    spark, tmp_path, monkeypatch
):
    def capture_buffer_sizes(spark, docs, _):
        return docs.select(
            *[
                lit(spark.conf.get(f"parquet.{buffer_type}.size")).alias(buffer_type)
                for buffer_type in ("page", "block")
            ]
        )

    spark.range(1).write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", capture_buffer_sizes)])
    spark.conf.set("parquet.page.size", "5000")
    original_conf = spark.conf.getAll
    assert_rows_equal(
        corpus_pipeline.run(spark, str(tmp_path)), [("5000", str(32 << 20))]
    )
    assert spark.conf.getAll == original_conf
