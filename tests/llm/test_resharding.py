import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows_equal
from wakeline.llm.flow import min_cost_flow
from wakeline.llm.resharding import (
    list_folders,
    plan_transfers,
    read_shards,
    reshard,
    with_slots,
    write_shards,
)


@pytest.mark.parametrize("seed", range(30))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    supplies = rng.multinomial(6, [1 / 3] * 3)
    capacities = rng.multinomial(7, [1 / 4] * 4)
    costs = rng.integers(0, 6, (3, 4)).astype(float)
    flow = min_cost_flow(supplies, capacities, costs)
    assignments = np.array(list(permutations(np.repeat(range(4), capacities), 6)))
    assert (
        (flow >= 0).all()
        and (flow.sum(axis=1) == supplies).all()
        and (flow.sum(axis=0) <= capacities).all()
    )
    assert (flow * costs).sum() == costs[
        np.repeat(range(3), supplies), assignments
    ].sum(axis=1).min()


def test_transfer_plan_moves_only_surplus_at_minimum_cost():
    def get_rack_aware_cost(source, target):
        return 0 if source == target else 1 if source % 2 == target % 2 else 10

    assert plan_transfers({0: 200, 1: 200}, [1] * 4, get_rack_aware_cost) == [
        (0, 0, 101),
        (0, 2, 99),
        (1, 1, 101),
        (1, 3, 99),
    ]
    assert plan_transfers({0: 5, 1: 7}, [0, 1]) == [(0, 1, 5), (1, 1, 7)]
    with pytest.raises(ValueError, match="Capacities"):
        plan_transfers({0: 5}, [0])


def get_shard_sizes(rows):
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += row.size
    return [sizes[shard] for shard in sorted(sizes)]


def test_resharding_minimizes_bytes_moved_and_rewrites_only_donor_shards(
    spark, tmp_path
):
    rng = random.Random(1)
    source_path = str(tmp_path / "old")
    target_path = str(tmp_path / "new")
    texts = [generate_text(rng, rng.randint(1, 40)) for _ in range(1500)]
    corpus = documents(
        spark,
        [*enumerate(texts + texts[:200]), *EDGE_CASE_ROWS],
        "shard",
        "size",
        "block",
        "part",
    )
    write_shards(corpus, source_path, 3)
    reshard(spark, source_path, target_path, [4, 2, 2, 1, 1])

    before = read_shards(spark, source_path).collect()
    after = read_shards(spark, target_path).collect()
    assert_rows_equal([row.document for row in after], corpus)
    total_bytes = sum(len((row.text or "").encode()) + 1 for row in corpus.collect())
    assert get_shard_sizes(after) == pytest.approx(
        [total_bytes * fraction for fraction in (0.4, 0.2, 0.2, 0.1, 0.1)], abs=500
    )
    assert len({(row.document.text, row.shard) for row in after}) == len(
        {row.document.text for row in after}
    )
    original_shards = {row.document.doc_id: row.shard for row in before}
    moved_bytes = sum(
        row.size for row in after if row.shard != original_shards[row.document.doc_id]
    )
    assert moved_bytes == pytest.approx(
        sum(get_shard_sizes(before)[1:]) - 0.4 * total_bytes, abs=500
    )
    assert [
        shard
        for shard, folder in list_folders(spark, target_path)
        if source_path in folder
    ] == [0]


def test_oversized_duplicate_group_is_split_across_shards(spark, tmp_path):
    rng = random.Random(2)
    source_path = str(tmp_path / "old")
    target_path = str(tmp_path / "new")
    write_shards(
        documents(
            spark,
            [
                (n, "a copy " * 5 if n % 2 else generate_text(rng, 5))
                for n in range(12_000)
            ],
        ),
        source_path,
        8,
    )
    reshard(spark, source_path, target_path, [1] * 6)
    rows = with_slots(
        read_shards(spark, target_path).select("shard", "size", "document.doc_id")
    ).collect()
    assert max(get_shard_sizes(rows)) < 1.15 * min(get_shard_sizes(rows))
    counts = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (s, slot) for s in range(6) for slot in range(counts[s])
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, "long " * 500_000), (2, "short")]], ids=["empty", "one long text"]
)
def test_resharding_preserves_rows_with_fewer_documents_than_shards(
    spark, tmp_path, rows
):
    write_shards(documents(spark, rows), str(tmp_path / "old"), 1)
    reshard(spark, str(tmp_path / "old"), str(tmp_path / "new"), [1] * 4)
    assert_rows_equal(
        read_shards(spark, str(tmp_path / "new")).select("document.*"), rows
    )
