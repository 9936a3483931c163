"""Toxic span tagging with a conditional random field (CRF), and document scoring from its marginals.

The tagger trains on texts with annotated toxic spans. If only document-level labels are available, use
`mark_spans_from_labels` to derive the span annotations first.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    desc,
    exp,
    inline,
    isnotnull,
    lit,
    log,
    log1p,
    octet_length,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from wakeline.functions.aggregates import total
from wakeline.llm import crf
from wakeline.llm.batches import (
    lengths_to_offsets,
    iter_chunks,
    make_list_array,
    map_text,
    run_starts,
    share,
    make_struct_array,
    expand_runs,
    valid_text,
)
from wakeline.llm.mixing import train_with_parameter_mixing
from wakeline.llm.sampling import sample_per_label
from wakeline.llm.words import TokenizedTexts, mix64
from wakeline.operators.joins import materialize_lookup_table
from wakeline.sources.scratch import materialize

MAX_CUES = 200_000
# A cue is a word or prefix that occurs almost only in toxic texts and is significant by log-likelihood ratio. Cues
# that meet only the second threshold must do so after excluding toxic texts already covered by stronger cues. A prefix
# that occasionally appears in non-toxic texts is also evaluated on just the texts with several distinct words using it.
_CUE_EVIDENCE_THRESHOLDS = (14.0, 8.0)
_MIN_CUE_PRECISION, _MIN_CUE_TEXTS = 0.8, 3
_SIGNATURE_WORDS = 4
_BYTES_PER_TRAINER = 2 << 20
_BYTES_PER_STEP = 16 << 10
_EPOCHS_PER_MIXING, _MIN_STEPS = 3, 300
# Calibration prior and its L2 strength. With few examples, two toxic words are enough to make a short text toxic.
_DEFAULT_CALIBRATION = (-4.0, 3.0, 3.0)
_DEFAULT_PULL = 0.1


class ToxicityModel(NamedTuple):
    """CRF `weights` and the logistic `calibration` coefficients that map its marginals to a document score."""

    weights: np.ndarray
    calibration: tuple[float, ...]


def _extract_spans(words: TokenizedTexts, is_marked: np.ndarray) -> pa.Array:
    """Return each text's runs of marked words as `start` and exclusive `end` code point offsets."""
    marked = np.flatnonzero(is_marked)
    text_idx = np.searchsorted(words.bounds, marked, side="right") - 1
    first_idx = run_starts(marked - np.arange(len(marked)) + text_idx)
    last_idx = np.append(first_idx, len(marked))[1:] - 1
    offsets = words.text_starts[text_idx[first_idx]]
    spans = make_struct_array(
        start=words.starts[marked[first_idx]] - offsets,
        end=words.ends[marked[last_idx]] - offsets,
    )
    return make_list_array(
        np.searchsorted(text_idx[first_idx], np.arange(len(words.bounds))), spans
    )


def _compute_minhash_signatures(texts: pa.Array) -> pa.Array:
    """Return each text's minimum shingle hash, which duplicates always share and near-duplicates usually do."""
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    positions = expand_runs(np.diff(words.bounds))[1]
    shingles = hashes
    for lag in range(1, _SIGNATURE_WORDS):
        shingles = mix64(shingles) + np.roll(hashes, lag) * (positions >= lag)
    minima = [
        doc.min(initial=np.iinfo(np.int64).max)
        for doc in np.split(shingles.view(np.int64), words.bounds[1:-1])
    ]
    return pa.array(minima, pa.int64())


def _extract_word_prefixes(texts: pa.Array) -> pa.Array:
    """Return each text's distinct word and prefix hashes (`spelling`); `is_varied` if different words share one."""
    words = TokenizedTexts(texts)
    features_by_text = np.split(
        crf.hash_word_features(words).view(np.int64), words.bounds[1:-1], axis=1
    )
    distinct_words = (
        features[:, np.unique(features[0], return_index=True)[1]]
        for features in features_by_text
    )
    hashes, word_counts = zip(
        *(np.unique(features, return_counts=True) for features in distinct_words)
    )
    occurrences = make_struct_array(
        spelling=np.concatenate(hashes), is_varied=np.concatenate(word_counts) > 1
    )
    return make_list_array(
        lengths_to_offsets(np.array(list(map(len, hashes)))), occurrences
    )


def _select_cues(sample: DataFrame, min_evidence: float) -> np.ndarray:
    toxic_rate = sample.agg(avg(col("toxic").cast("int"))).first()[0]
    if not toxic_rate or toxic_rate == 1:
        return np.empty(0, np.int64)

    def llr_term(count: Column, expected_rate: float) -> Column:
        return when(
            count > 0, count * log(count / col("texts") / expected_rate)
        ).otherwise(0)

    def count_texts(condition: Column) -> Column:
        return struct(
            count_if(condition).alias("texts"),
            count_if(condition & col("toxic")).alias("toxic_texts"),
        )

    occurrences = map_text(
        "text",
        _extract_word_prefixes,
        "array<struct<spelling long, is_varied boolean>>",
    )
    toxic = col("toxic_texts")
    cues = (
        sample.select("toxic", inline(occurrences))
        .groupBy("spelling")
        .agg(
            array(count_texts(lit(True)), count_texts(col("is_varied"))).alias(
                "tallies"
            )
        )
        .select("spelling", inline("tallies"))
        .filter(
            (toxic >= _MIN_CUE_TEXTS)
            & (toxic >= max(_MIN_CUE_PRECISION, (3 + toxic_rate) / 4) * col("texts"))
        )
        .withColumn(
            "evidence",
            llr_term(toxic, toxic_rate)
            + llr_term(col("texts") - toxic, 1 - toxic_rate),
        )
        .filter(col("evidence") >= min_evidence)
    )
    return (
        cues.orderBy(desc("evidence"), "spelling")
        .limit(MAX_CUES)
        .toArrow()["spelling"]
        .to_numpy()
    )


def _with_cue_spans(sample: DataFrame, cues: np.ndarray) -> DataFrame:
    def find_cue_spans(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts)
        features = crf.hash_word_features(words).view(np.int64)
        is_cue = pc.is_in(pa.array(features.ravel()), pa.array(cues)).to_numpy(
            zero_copy_only=False
        )
        return _extract_spans(words, is_cue.reshape(features.shape).any(axis=0))

    toxic_text = when(col("toxic"), col("text"))
    return sample.withColumn(
        "spans",
        map_text(toxic_text, find_cue_spans, "array<struct<start long, end long>>"),
    )


def mark_spans_from_labels(
    documents: DataFrame, labels: DataFrame, sample_rows: int = 5000
) -> DataFrame:
    """Build training examples (`text`, `toxic`, `weight`, `spans`) from document-level `labels` (`doc_id`, `toxic`).

    Texts are deduplicated, then at most `sample_rows` are sampled per label. The weight is the inverse of the label's
    sampling rate. A word is marked if it or its prefix occurs almost only in toxic documents; the top `MAX_CUES` such
    cues are used at each evidence threshold. Null ids and labels are dropped, and no spans are marked unless both
    labels are present.
    """
    signature = map_text("text", _compute_minhash_signatures, "long")
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    labeled = documents.select("doc_id", signature.alias("signature")).join(
        valid_labels, "doc_id"
    )
    distinct = materialize(
        labeled.groupBy("signature", "toxic").agg(F.min("doc_id").alias("doc_id")),
        "labelled-texts",
    )
    sampled_ids = materialize_lookup_table(
        sample_per_label(distinct, "toxic", "signature", sample_rows), "drawn-labels"
    )
    total_counts, sample_counts = (
        dict(df.groupBy("toxic").count().collect()) for df in (distinct, sampled_ids)
    )
    toxic_weight, nontoxic_weight = (
        total_counts.get(label, 0) / sample_counts.get(label, 1)
        for label in (True, False)
    )
    weight = when(col("toxic"), toxic_weight).otherwise(nontoxic_weight).alias("weight")

    # An id can appear with different texts, so match on the signature to get the sampled one.
    texts = (
        documents.select("doc_id", "text")
        .join(sampled_ids, "doc_id")
        .filter(signature == col("signature"))
    )
    examples = texts.groupBy("signature", "toxic").agg(F.min("text").alias("text"))
    sample = materialize(examples.select("text", "toxic", weight), "toxicity-sample")

    strong_threshold, weak_threshold = _CUE_EVIDENCE_THRESHOLDS
    cues = _select_cues(sample, strong_threshold)
    unmatched = _with_cue_spans(sample, cues).filter(size("spans") == 0)
    return _with_cue_spans(
        sample, np.append(cues, _select_cues(unmatched, weak_threshold))
    )


def _iter_labeled_chains(
    batch: pa.RecordBatch, table_size: int
) -> Iterator[tuple[crf.Chain, np.ndarray]]:
    span_lists = iter(batch["spans"].to_pylist())
    for texts in iter_chunks(batch["text"], _BYTES_PER_STEP):
        words = TokenizedTexts(texts)
        in_span = np.zeros(words.text_starts[-1], bool)
        for text_mask, spans in zip(
            np.split(in_span, words.text_starts[1:-1]), span_lists
        ):
            for span in filter(None, spans or ()):
                text_mask[span["start"] : span["end"]] = True
        yield crf.Chain.of(words, table_size), in_span[words.starts]


def _train_tagger(
    examples: DataFrame, table_bits: int, mixing_rounds: int
) -> np.ndarray:
    total_bytes = examples.agg(total(octet_length("text"))).first()[0]
    partitioned = examples.select(valid_text(), "spans").repartition(
        1 + total_bytes // _BYTES_PER_TRAINER, "text"
    )
    shuffled = partitioned.sortWithinPartitions(xxhash64("text"))

    def train_partition(weights: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
        if chains := [
            chain
            for batch in batches
            for chain in _iter_labeled_chains(batch, len(weights))
        ]:
            crf.train_adagrad(
                weights, chains, max(_MIN_STEPS, _EPOCHS_PER_MIXING * len(chains))
            )

    weights = crf.init_weights(table_bits)
    for _ in range(mixing_rounds):
        weights = train_with_parameter_mixing(shuffled, weights, train_partition)
    return weights


def _tag_texts(weights: np.ndarray, texts: pa.Array) -> pa.Array:
    """Tag texts with the CRF. `mass` sums squared marginals so that many tiny ones do not add up to a toxic word."""
    words = TokenizedTexts(texts)
    marginals, _ = crf.Chain.of(words, len(weights)).infer(weights)
    lengths = np.diff(words.bounds)
    mass = np.bincount(
        expand_runs(lengths)[0], np.square(marginals), len(texts)
    ).astype(np.float64)
    return make_struct_array(
        words=lengths, mass=mass, spans=_extract_spans(words, marginals >= 0.5)
    )


def _apply_tagger(
    df: DataFrame, passthrough_cols: list[str], weights: np.ndarray
) -> DataFrame:
    shared_weights = share(df.sparkSession, weights)
    result_type = (
        "struct<words long, mass double, spans array<struct<start long, end long>>>"
    )
    tags = map_text(
        "text",
        lambda texts: _tag_texts(shared_weights.value, texts),
        result_type,
        chunk_bytes=256 << 10,
    )
    return df.select(*passthrough_cols, tags.alias("tags")).select(
        *passthrough_cols, "tags.*"
    )


def _calibration_features() -> list[Column]:
    """Return the intercept, toxic word count and toxic word density features."""
    return [lit(1.0), log1p("mass"), sqrt(100 * col("mass") / (col("words") + 50))]


def _fit_calibration(tagged: DataFrame) -> tuple[float, ...]:
    """Fit a weighted logistic regression for `toxic`, binning features to bound the rows collected to the driver."""
    feature_bin = array(*[F.round(feature, 1) for feature in _calibration_features()])
    sums = [
        F.sum(when(cond, col("weight")).otherwise(0))
        for cond in (isnotnull("toxic"), col("toxic"))
    ]
    bins = tagged.groupBy(feature_bin).agg(*sums).collect()
    features = np.reshape([row[0] for row in bins], (-1, len(_DEFAULT_CALIBRATION)))
    totals, positives = np.reshape([row[1:] for row in bins], (-1, 2)).T
    weights = np.zeros(features.shape[1])
    l2_penalty = _DEFAULT_PULL * np.eye(features.shape[1])
    for _ in range(30):
        probs = crf.sigmoid(features @ weights)
        gradient = features.T @ (positives - totals * probs) + l2_penalty @ (
            _DEFAULT_CALIBRATION - weights
        )
        step = np.linalg.solve(
            (features.T * totals * probs * (1 - probs)) @ features + l2_penalty,
            gradient,
        )
        weights += step / max(1, np.abs(step).max() / 2)
    return tuple(weights.tolist())


def train_toxicity(
    examples: DataFrame, table_bits: int = 21, mixing_rounds: int = 2
) -> ToxicityModel:
    """Train a model on all examples, using their `text`, toxic `spans` and document-level `toxic` label.

    A word is toxic if it starts inside a span; null spans are ignored. With no examples, the model flags nothing.
    An optional `weight` column holds sample weights, so that scores are calibrated to the true toxic rate.
    """
    weights = _train_tagger(examples, table_bits, mixing_rounds)
    weighted = (
        examples
        if "weight" in examples.columns
        else examples.withColumn("weight", lit(1.0))
    )
    return ToxicityModel(
        weights, _fit_calibration(_apply_tagger(weighted, ["toxic", "weight"], weights))
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1 and toxic `spans` (code point offsets) for each document's full `text`.

    Spans are runs of words with a toxic probability of at least 0.5. Null texts and texts with no words score 0.
    """
    log_odds = sum(
        weight * feature
        for weight, feature in zip(model.calibration, _calibration_features())
    )
    score = when(col("words") > 0, 1 / (1 + exp(-log_odds))).otherwise(0.0)
    return _apply_tagger(documents, ["doc_id"], model.weights).select(
        "doc_id", score.alias("score"), "spans"
    )
