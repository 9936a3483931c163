import math
import pickle
import random
import tracemalloc
from collections import Counter
from statistics import mean
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from tests.llm.support import EDGE_CASE_ROWS, collect_by_id, documents, generate_text
from tests.support import assert_rows_equal
from wakeline.llm import language_model, maxent, queries
from wakeline.llm.language_model import score_documents, train_language_model
from wakeline.llm.mixing import train_with_parameter_mixing


def tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


def test_maxent_is_normalized_starts_at_prior_and_learns_skip_gram():
    rng = np.random.default_rng(0)
    prior_counts = rng.integers(1, 100, maxent.UNITS).astype(float)
    model = maxent.MaxEnt(maxent.init_weights(15), prior_counts)

    def predict_next(*history):
        units = np.array([[*history, unit] for unit in range(maxent.UNITS)])
        log_probs = model.log10_probabilities(
            units.ravel(), np.full(len(units), units.shape[1])
        )
        return 10 ** log_probs.reshape(units.shape)[:, -1]

    assert predict_next(5, 6, 7) == pytest.approx(
        prior_counts / prior_counts.sum(), rel=1e-4
    )
    sequences = rng.integers(0, 20, (20_000, 4))
    sequences[:, 3] = sequences[:, 0] + 500
    model.learn(sequences.ravel(), np.full(len(sequences), 4))
    assert (
        predict_next(5, 6, 7).sum() == pytest.approx(1, abs=1e-4)
        and predict_next(5, 6, 7)[505] > 0.8
    )


@pytest.mark.parametrize("max_broadcast_words", [20, 10**6])
def test_base_scores_match_unigram_reference_regardless_of_broadcast_limit(
    spark, max_broadcast_words
):
    rng = random.Random(1)
    train_rows = (
        [(doc_id, generate_text(rng, 80).title()) for doc_id in range(50)]
        + [(50, "x" * 100)]
        + EDGE_CASE_ROWS
    )
    rows = [
        *train_rows,
        (60, generate_text(rng, 300_000)),
        (61, "unseen\x0bunseen É é\r\n"),
    ]
    counts = Counter(token for _, text in train_rows for token in tokens(text))
    normalizer = counts.total() + len(counts) + 1

    model = train_language_model(
        documents(spark, train_rows, "word", "count"), table_bits=10
    )
    scores = score_documents(
        documents(spark, rows, "score", "row_no"), model, max_broadcast_words
    ).collect()
    expected = [
        (
            doc_id,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            sum(math.log10((counts[t] + 1) / normalizer) for t in doc_tokens),
        )
        for doc_id, doc_tokens in ((doc_id, tokens(text)) for doc_id, text in rows)
    ]
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert_rows_equal([row[:4] for row in scores], expected)
    assert all(-math.inf < row.score < 0 for row in scores)


def test_word_order_affects_score(spark):
    rng = random.Random(2)
    sequential_texts = [
        " ".join(f"w{(start + step) % 40}" for step in range(50))
        for start in rng.choices(range(40), k=400)
    ]
    model = train_language_model(documents(spark, list(enumerate(sequential_texts))))
    scores = collect_by_id(
        score_documents(
            documents(spark, [(1, "w3 w4 w5 w6 w7"), (2, "w6 w4 w7 w3 w5")]), model
        )
    )
    assert scores[1].base_score == pytest.approx(scores[2].base_score)
    assert scores[1].score > scores[1].base_score + 2 > scores[2].score + 2


def test_learns_rare_bigrams_with_shared_suffix_and_probabilities_sum_to_one(spark):
    bigrams = [f"a{i:04}ing b{i:04}ing" for i in range(1500)]
    model = train_language_model(documents(spark, list(enumerate(bigrams * 20))))
    scores = collect_by_id(
        score_documents(
            documents(spark, [(1, "a1200ing b1200ing"), (2, "a1200ing b1201ing")]),
            model,
        )
    )
    assert scores[1].base_score == pytest.approx(scores[2].base_score)
    assert scores[1].score > scores[2].score + 0.5

    next_words = [*" ".join(bigrams).split(), "", "unseen", "unseeing"]
    encoded_words = pa.array(
        [word for next_word in next_words for word in ("a1200ing", next_word)]
    ).dictionary_encode()
    maxent_model = maxent.MaxEnt(model.weights, model.vocabulary.classes)
    log_probs = maxent_model.log10_probabilities(
        model.vocabulary.of(encoded_words), np.full(len(next_words), 2)
    )
    assert (10 ** log_probs[1::2]).sum() == pytest.approx(1, abs=1e-5)


def test_model_trained_on_empty_corpus_scores_zero(spark):
    model = train_language_model(documents(spark, []), table_bits=10)
    (row,) = score_documents(documents(spark, [(1, "any words")]), model).collect()
    assert tuple(row) == pytest.approx((1, 3, 0, 0, 0), abs=1e-6)
    assert_rows_equal(score_documents(documents(spark, []), model), [])


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, gulf_dir):
    rows = queries.document_likelihoods(spark, gulf_dir).where("held_out").collect()
    assert mean(row.score > row.base_score for row in rows) > 0.95
    assert sum(row.score for row in rows) > 0.92 * sum(row.base_score for row in rows)


def test_tile_size_does_not_affect_weights_or_scores(monkeypatch):
    units = np.random.default_rng(3).integers(0, 90, 3000)
    lengths = np.array([1, 0, 2, 2997, 0])

    def train_and_score():
        weights = maxent.init_weights(10)
        model = maxent.MaxEnt(weights, np.ones(maxent.UNITS))
        model.learn(units, lengths)
        return weights, model.log10_probabilities(units, lengths)

    expected = train_and_score()
    monkeypatch.setattr(maxent, "_TILE_STEPS", 7)
    assert expected[0].any() and all(map(np.array_equal, train_and_score(), expected))


def test_deserialized_model_updates_use_canonical_float32_for_numpy_fast_path(
    monkeypatch,
):
    model_cls, weights = pickle.loads(
        cloudpickle.dumps((maxent.MaxEnt, maxent.init_weights(10)))
    )
    model = model_cls(weights, np.ones(maxent.UNITS))
    subtract_spy = Mock(wraps=np.subtract)
    monkeypatch.setattr(np, "subtract", subtract_spy)
    model.learn(np.arange(100), np.array([100]))
    updates = [call.args for call in subtract_spy.at.call_args_list]
    assert updates and all(
        target.dtype is deltas.dtype is np.dtype(np.float32)
        for target, _, deltas in updates
    )


def test_trainers_receive_cache_aligned_weights(spark):
    def record_alignment_offset(weights, _):
        weights += 1 + weights.ctypes.data % 128

    assert (
        train_with_parameter_mixing(
            spark.range(2, numPartitions=2),
            maxent.init_weights(15),
            record_alignment_offset,
        )
        == 1
    ).all()


def test_deserialized_scorer_is_cache_aligned_and_does_not_reindex_frequent_words(
    spark, monkeypatch
):
    corpus = documents(spark, [(1, " ".join(f"w{i}" for i in range(3000)))])
    model = train_language_model(corpus, table_bits=10)
    share_spy = Mock(wraps=language_model.share)
    monkeypatch.setattr(language_model, "share", share_spy)
    score_documents(corpus, model)
    scorer = pickle.loads(cloudpickle.dumps(share_spy.call_args.args[1]))
    index_in_spy = Mock(wraps=pa.compute.index_in)
    monkeypatch.setattr(pa.compute, "index_in", index_in_spy)

    (totals,) = scorer(pa.array(["w7 unseen w2999 unseen"])).to_pylist()
    assert (totals["n_known"], totals["rare"]) == (3, [{"word": "unseen", "times": 2}])
    assert all(
        len(call.args[1]) <= maxent.UNITS for call in index_in_spy.call_args_list
    )
    assert (
        scorer.weights.ctypes.data % 128
        == scorer.vocabulary.classes.log_priors.ctypes.data % 128
        == 0
    )


def test_hash_collision_does_not_return_count_of_another_word(monkeypatch):
    monkeypatch.setattr(
        "pandas.util.hash_array", lambda words, **_: np.zeros(len(words), np.uint64)
    )
    frequent_words = language_model._FrequentWords(
        pa.table({"word": ["a", "b"], "count": [5, 7]})
    )
    assert frequent_words.counts_of(
        pa.array(["c", "b", "a", "d"]), np.array([0, 0, 0, 1])
    ).tolist() == [0, 0, 5, 0]


def test_scores_match_reference_hierarchical_softmax():
    rng = np.random.default_rng(4)
    hash_multiplier = 0x9E3779B97F4A7C15
    class_tree = maxent.ClassTree(
        rng.random(maxent.UNITS), {600: rng.random(2000), 601: rng.random(3)}
    )
    weights = rng.standard_normal(maxent.init_weights(6).shape, np.float32)
    units = np.array([5, 600, 1023, 601, 600, 0, 5])
    word_hashes = rng.integers(-(2**63), 2**63, 7)
    slots = class_tree.first_slots[units] + [0, 1999, 0, 2, 0, 0, 0]

    def reference_log_prob(position, doc_start):
        slot, log_prob = int(slots[position]), 0
        while slot >= 0:
            class_id, child_index = divmod(slot, maxent.CLASS_SIZE)
            sources = [word_hashes] if 32 < class_id else [word_hashes, units]
            logits = class_tree.log_priors[class_id].astype(float)
            for table_index, (values, lags) in enumerate(
                (values, lags) for values in sources for lags in maxent.FEATURES
            ):
                key = 0
                for lag in lags:
                    key = (
                        key
                        + int(
                            values[position - lag]
                            if position - lag >= doc_start
                            else maxent.UNITS
                        )
                    ) * hash_multiplier
                logits += weights[
                    64 * table_index
                    + ((key + class_id) * hash_multiplier % 2**64 >> 58)
                ]
            log_prob += math.log10(np.exp(logits[child_index]) / np.exp(logits).sum())
            slot = int(class_tree.parent_slots[class_id])
        return log_prob

    log_probs = maxent.MaxEnt(weights, class_tree).log10_probabilities(
        maxent.Tokens(word_hashes, units, slots), np.array([2, 0, 5])
    )
    assert log_probs == pytest.approx(
        [
            reference_log_prob(position, 0 if position < 2 else 2)
            for position in range(7)
        ],
        rel=1e-5,
    )
    assert class_tree.units_of(slots).tolist() == units.tolist()


@pytest.mark.parametrize(
    "work", [maxent.MaxEnt.learn, maxent.MaxEnt.log10_probabilities]
)
def test_long_text_features_are_not_fully_materialized(work):
    model = maxent.MaxEnt(maxent.init_weights(6), np.ones(maxent.UNITS))
    units = np.arange(200_000) % maxent.UNITS
    tracemalloc.start()
    try:
        work(model, units, np.array([len(units)]))
        assert tracemalloc.get_traced_memory()[1] < 88 * len(units)
    finally:
        tracemalloc.stop()


def test_sampling_matches_inverse_cdf_reference_without_matmul(monkeypatch):
    rng, num_samples = np.random.default_rng(5), 2000
    model = maxent.MaxEnt(
        rng.standard_normal(maxent.init_weights(6).shape, np.float32),
        rng.random(maxent.UNITS),
    )
    class_ids, child_indices = rng.integers(0, maxent.CLASS_SIZE, (2, num_samples))
    steps = maxent._Steps(
        np.arange(num_samples),
        class_ids,
        rng.integers(0, 64, (8, num_samples)),
        child_indices,
    )
    cumulative_odds = np.vstack([odds.cumsum(axis=1) for _, odds in model._odds(steps)])
    thresholds = (
        np.random.default_rng(0).random(num_samples, np.float32)
        * cumulative_odds[:, -1]
    )

    monkeypatch.setattr(np, "matmul", matmul_spy := Mock(wraps=np.matmul))
    assert model._draw(steps).tolist() == list(
        map(np.searchsorted, cumulative_odds, thresholds)
    )
    assert not matmul_spy.called
