import random
from itertools import product

import numpy as np
import pytest

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    generate_text,
    words,
)
from tests.support import assert_rows_equal, make_df
from wakeline.llm import crf, queries
from wakeline.llm.toxicity import mark_spans_from_labels, score_toxicity, train_toxicity
from wakeline.sources.tables import load_table

# Synthetic toxic words for testing.
INSULTS = ["zorbix", "quaffle", "plonkus"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize("coupling", [-4.0, 0.0, 1.5, 9.0])
def test_crf_marginals_match_brute_force_enumeration(coupling):
    emission_scores = np.random.default_rng(0).normal(-coupling, 2, 9)
    has_next = np.array([1, 1, 1, 0, 0, 1, 1, 1, 0], bool)
    tag_sequences = np.array(list(product((0, 1), repeat=9)))
    pair_counts = (tag_sequences[:, :-1] * tag_sequences[:, 1:]) @ has_next[:-1]
    potentials = np.exp(tag_sequences @ emission_scores + coupling * pair_counts)
    marginals, mean_pair_count = crf.forward_backward(
        emission_scores, coupling, has_next
    )
    assert marginals == pytest.approx(
        potentials @ tag_sequences / potentials.sum(), abs=1e-6
    )
    assert mean_pair_count == pytest.approx(
        potentials @ pair_counts / potentials.sum(), abs=1e-6
    )


def test_learns_spans_and_scores_from_document_level_labels(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(300):
        doc_words = words(rng, 60) + rng.choices(INSULTS, k=3 * (doc_id % 5 == 0))
        rows.append((doc_id, " ".join(rng.sample(doc_words, len(doc_words)))))
    rows += [(doc_id, f"bystander {rows[0][1]}") for doc_id in range(300, 800, 5)]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows] + [
        (-1, 0),
        (-2, None),
        (None, 1),
        (-6, 0),
    ]
    corpus = documents(spark, rows + EDGE_CASE_ROWS, "toxic", "spans")
    model = train_toxicity(
        mark_spans_from_labels(corpus, make_df(spark, labels, LABEL_SCHEMA))
    )

    long_text = generate_text(rng, 200_000)
    texts = [
        "\U0001f6a2 ka ZORBIX, quaffle! ri plonkus",
        "bystander ka bystander",
        long_text,
        f"{long_text} zorbix",
    ]
    results = collect_by_id(
        score_toxicity(
            documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS], "score", "mass"),
            model,
        )
    )
    assert results[0].score > 0.9 and results[0].spans == [(5, 20), (25, 32)]
    assert not [
        results[n]
        for n in (1, 2, -5, -6, None)
        if results[n].score >= 0.1 or results[n].spans
    ]
    assert results[3].spans == [(len(long_text) + 1, len(long_text) + 7)]
    assert [results[doc_id].score for doc_id in (-1, -2, -3)] == [0, 0, 0]
    assert_rows_equal(score_toxicity(documents(spark, []), model), [])


def test_learns_toxic_stem_despite_occasional_use_in_non_toxic_texts(spark):
    rng = random.Random(2)

    def make_text(stem_count):
        return " ".join(
            [
                generate_text(rng, 40),
                *[f"zorb{word}" for word in words(rng, stem_count, "south")],
                generate_text(rng, 20),
            ]
        )

    rows = list(enumerate(map(make_text, [4] * 8 + [1] * 12 + [0] * 180)))
    labels = make_df(
        spark, [(doc_id, int(doc_id < 8)) for doc_id, _ in rows], LABEL_SCHEMA
    )
    model = train_toxicity(mark_spans_from_labels(documents(spark, rows), labels))
    results = collect_by_id(
        score_toxicity(
            documents(
                spark, [(stem_count, make_text(stem_count)) for stem_count in (0, 1, 5)]
            ),
            model,
        )
    )
    assert results[5].score > 0.7 and max(results[0].score, results[1].score) < 0.3


def test_duplicates_do_not_count_toward_sample_limit(spark):
    rng = random.Random(3)
    rows = list(
        enumerate(
            [generate_text(rng, 30) for _ in range(19)] + [generate_text(rng, 30)] * 500
        )
    )
    labels = make_df(spark, [(doc_id, 0) for doc_id, _ in rows], LABEL_SCHEMA)
    examples = mark_spans_from_labels(documents(spark, rows), labels, sample_rows=20)
    assert_rows_equal(examples.select("text"), list({(text,) for _, text in rows}))


def test_scores_use_class_prior_from_all_labels_instead_of_sample(spark):
    corpus = documents(spark, [(doc_id, f"note{doc_id}") for doc_id in range(400)])
    labels = make_df(
        spark, [(doc_id, int(doc_id < 40)) for doc_id in range(400)], LABEL_SCHEMA
    )
    model = train_toxicity(mark_spans_from_labels(corpus, labels, sample_rows=20))
    assert score_toxicity(
        documents(spark, [(1, "note")]), model
    ).first().score == pytest.approx(0.1, abs=0.02)


def test_model_trained_without_labels_predicts_non_toxic(spark):
    corpus = make_df(spark, [(1, "zorbix zorbix")], DOCUMENT_SCHEMA)
    model = train_toxicity(
        mark_spans_from_labels(corpus, make_df(spark, [], LABEL_SCHEMA))
    )
    (row,) = score_toxicity(corpus, model).collect()
    assert row.score < 0.1 and row.spans == []


def test_held_out_recall_and_precision_meet_thresholds(spark, large_gulf_dir):
    scores = queries.document_toxicity(spark, large_gulf_dir).filter("held_out")
    rows = scores.join(load_table(spark, large_gulf_dir, "labels"), "doc_id").collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(
        row.toxic for row in rows
    ) and true_positives >= 0.95 * sum(row.predicted for row in rows)
