import math

import numpy as np
import pytest

from tests.llm.support import reference_component_ids
from tests.support import NAN, assert_rows_equal, make_df
from wakeline.llm import queries
from wakeline.llm.embedding_duplicates import group_similar_vectors
from wakeline.llm.quantizer import ProductQuantizer
from wakeline.sources.tables import load_table

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosines(rng, vectors, cosines):
    """Return random unit vectors with the given cosine similarities to `vectors`."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        noise - vectors * np.sum(vectors * noise, axis=1, keepdims=True)
    )
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def brute_force_groups(vectors):
    adjacency = (normalize(vectors) @ normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    component_ids = reference_component_ids(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, int(row.sum()), component_ids[i], component_ids[i] == i)
        for i, row in enumerate(adjacency)
    ]


def table(spark, vectors):
    return make_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)


def test_quantizer_keeps_all_near_pairs_with_few_false_positives():
    rng = np.random.default_rng(0)
    indexed_vectors = normalize(rng.normal(size=(2000, 64)))
    query_vectors = make_vectors_at_cosines(rng, indexed_vectors[:200], 0.9)
    quantizer = ProductQuantizer.fit(indexed_vectors, 1, 0.9, 1)
    is_candidate = quantizer.may_be_within(
        math.sqrt(0.2), 0, *quantizer.encode(indexed_vectors)[1:], query_vectors
    )
    assert is_candidate.diagonal().all() and is_candidate.mean() < 0.02


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    originals = normalize(rng.normal(size=(2000, 64)))
    vectors = np.vstack(
        [
            originals,
            make_vectors_at_cosines(
                rng, originals, rng.uniform(0.895, 0.91, (2000, 1))
            ),
        ]
    )
    actual = sorted(group_similar_vectors(table(spark, vectors)).collect())
    expected = brute_force_groups(vectors)
    assert all(
        row.n_links <= expected_row[1] for row, expected_row in zip(actual, expected)
    )
    assert sum(row.n_links for row in actual) >= 0.95 * sum(
        expected_row[1] for expected_row in expected
    )


@pytest.mark.parametrize(
    "block_rows", [40, 4096], ids=["crowds and tiles", "whole lists"]
)
def test_probing_all_lists_is_exact_for_duplicates_chains_and_dense_cluster(
    spark, block_rows
):
    rng = np.random.default_rng(2)
    scattered = normalize(rng.normal(size=(150, 20)))
    cluster = make_vectors_at_cosines(
        rng, np.tile(scattered[0], (260, 1)), 1 - 0.15 * rng.random((260, 1)) ** 4
    )
    chain = np.pad(
        [[math.cos(step * 0.4), math.sin(step * 0.4)] for step in range(12)],
        [(0, 0), (0, 18)],
    )
    vectors = rng.permutation(
        np.vstack(
            [
                scattered,
                cluster,
                chain,
                np.tile(cluster[:2], (50, 1)),
                7 * scattered[:9],
            ]
        )
    )
    groups_df = group_similar_vectors(
        table(spark, vectors), recall=1, block_rows=block_rows
    )
    assert_rows_equal(groups_df, brute_force_groups(vectors))


def test_invalid_vectors_form_singleton_groups(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, NAN],
        [math.inf, 0.0],
    ] * 2
    valid_rows = [
        (20, [1e-300, 0.0]),
        (21, [1e300]),
        (22, [0.0, 1.0]),
        (22, [0.0, 1.0]),
        (None, [1.0, 0.0]),
    ]
    df = make_df(
        spark, [*enumerate(invalid_vectors), *valid_rows], VECTOR_SCHEMA
    ).selectExpr("*", "1 AS node", "2 AS kept")
    expected_invalid = [
        (vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))
    ]
    expected_valid = [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 1, 22, True),
        (22, 1, 22, True),
        (None, 0, None, True),
    ]
    assert_rows_equal(group_similar_vectors(df), expected_invalid + expected_valid)
    assert_rows_equal(group_similar_vectors(df.filter("vec_id < 20")), expected_invalid)
    assert_rows_equal(group_similar_vectors(make_df(spark, [], VECTOR_SCHEMA)), [])


def test_embedding_groups_query_matches_brute_force(spark, gulf_dir):
    vectors = np.array(
        [
            row.embedding
            for row in load_table(spark, gulf_dir, "embeddings")
            .orderBy("vec_id")
            .collect()
        ]
    )
    assert_rows_equal(
        queries.embedding_groups(spark, gulf_dir), brute_force_groups(vectors)
    )
