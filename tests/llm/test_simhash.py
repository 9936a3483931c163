import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    reference_component_ids,
)
from tests.support import assert_rows_equal, make_df
from wakeline.llm import queries
from wakeline.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    group_near_duplicates,
    simhash,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 4]) for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance):
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(fingerprints.items(), 2)
        if (x ^ y).bit_count() <= max_distance
    ]
    return reference_component_ids(fingerprints, edges)


def test_single_shingle_fingerprint_equals_spark_xxhash64(spark):
    row = (
        documents(spark, [(1, " É\tTwo  words\n")])
        .select(simhash("text"), xxhash64(lit("É two words")))
        .first()
    )
    assert row[0] == row[1]


@pytest.mark.parametrize(
    ("distance", "segments", "block_rows"),
    [(4, 3, 16_384), (4, 3, 60), (4, 2, 200), (7, 3, 300)],
)
def test_fingerprint_groups_match_all_pairs_reference(
    spark, distance, segments, block_rows
):
    rng = random.Random(distance + block_rows)
    fingerprints = [0, 2**64 - 1, *[rng.getrandbits(64) for _ in range(30)]]
    for i in range(700):
        base_fingerprint = fingerprints[2] if i % 3 == 0 else rng.choice(fingerprints)
        fingerprints.append(
            base_fingerprint
            ^ sum(
                1 << bit
                for bit in rng.sample(
                    range(64), rng.choice([0, distance, distance + 1])
                )
            )
        )
    fingerprints_df = make_df(
        spark,
        [(n, v - (v >> 63 << 64)) for n, v in enumerate(fingerprints)],
        "doc_id bigint, fingerprint bigint",
    )
    components_df = group_fingerprints(
        fingerprints_df, distance, segments, block_rows
    ).select("doc_id", "component_id")
    assert_rows_equal(
        components_df,
        list(reference_components(dict(enumerate(fingerprints)), distance).items()),
    )


def test_simhash_query_matches_brute_force_on_edge_cases_and_long_texts(
    spark, tmp_path
):
    rng = random.Random(1)
    texts = [generate_text(rng, size) for size in (1, 3, 4, 5, 6, 40, 900, 30_000)]
    texts += [
        texts[6].upper(),
        f"{texts[7]} one more",
        "a b c d " * 50,
        "a b\x0bc\x1cd e f",
    ]
    rows = [*enumerate(texts), *[row for row in EDGE_CASE_ROWS if row[0] is not None]]
    documents(spark, rows, "fingerprint", "node").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    component_ids = reference_components(fingerprints, 4)
    assert (component_ids[8], component_ids[9], component_ids[-1]) == (6, 7, -3)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id, _ in rows
    ]
    assert_rows_equal(queries.simhash_groups(spark, str(tmp_path)), expected)


def test_deduplication_keeps_one_full_row_per_group(spark):
    rows = [
        (5, "a copied text"),
        (2, "A copied  text"),
        (2, "A copied  text"),
        (None, "a copied text"),
        (7, "alone"),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows, "is_first", "component_id")
    )
    assert_rows_equal(deduplicated_df, [(*row, "other", "other") for row in rows[2:]])


def test_empty_input_returns_no_groups(spark):
    assert_rows_equal(group_near_duplicates(documents(spark, [])), [])
