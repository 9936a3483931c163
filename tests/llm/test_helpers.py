import mmap
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_rows_equal, make_df, get_physical_plan
from wakeline.llm.batches import iter_chunks, map_text, make_struct_array
from wakeline.llm.mixing import train_with_parameter_mixing
from wakeline.llm.numbering import add_group_row_number
from wakeline.llm.sampling import assign_fold, sample_per_label
from wakeline.llm.words import TokenizedTexts


def test_chunks_keep_texts_whole_and_in_order():
    texts = ["aaaa", None, "b" * 50, "", "cc", "dd"]
    assert [chunk.to_pylist() for chunk in iter_chunks(pa.array(texts), 10)] == [
        ["aaaa", "", "b" * 50],
        ["", "cc", "dd"],
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAbéÉ1 \n,’ 船\U0001f6a2", max_size=30), min_size=1, max_size=6)
)
def test_tokens_match_regex_and_hashes_are_case_insensitive(texts):
    tokenized = TokenizedTexts(pa.array(["ignored", *texts])[1:])
    joined = "".join(texts)
    expected = [regex.findall(r"船|[aAbéÉ1]+", text) for text in texts]
    tokens = [joined[start:end] for start, end in zip(tokenized.starts, tokenized.ends)]
    assert tokens == sum(expected, []) and np.diff(tokenized.bounds).tolist() == list(
        map(len, expected)
    )
    lowercased = [token.lower() for token in tokens]
    hashes = tokenized.hashes().tolist()
    assert len(set(zip(lowercased, hashes))) == len(set(lowercased)) == len(set(hashes))


def test_folds_are_assigned_by_crc32_of_id_string(spark):
    rows = (
        make_df(spark, [(-7,), (0,), (2**62,)], "id bigint")
        .select("id", assign_fold("id", 7))
        .collect()
    )
    assert all(fold == zlib.crc32(str(row_id).encode()) % 7 for row_id, fold in rows)


def test_sample_is_capped_per_label_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr(
        "id", "CASE WHEN id < 3 THEN 'rare' WHEN id > 9 THEN 'hot' END AS label"
    )
    first, second = (
        sorted(sample_per_label(input_df, "label", "id", 20).collect())
        for input_df in (df, df.coalesce(1))
    )
    assert (
        first == second and [row.label for row in first] == ["rare"] * 3 + ["hot"] * 20
    )


def test_row_numbers_are_contiguous_with_skewed_groups_and_ties(spark):
    df = spark.range(3000).selectExpr(
        "least(id % 10, 2) AS grp", "nullif(id % 700, 0) AS identity"
    )
    numbered = sorted(
        add_group_row_number(df, "grp", ["identity"], "number")
        .select("grp", "number")
        .collect()
    )
    assert numbered == [
        (group, number)
        for group, size in enumerate((300, 300, 2400))
        for number in range(size)
    ]


def test_parameter_mixing_averages_over_partitions_that_updated_each_weight(spark):
    def update_weights(weights, batches):
        partition_id = next(batches)["id"][0].as_py()
        weights[[0, 1000 + partition_id]] += partition_id + 1

    mixed = train_with_parameter_mixing(
        spark.range(3, numPartitions=3), np.ones(1024, np.float32), update_weights
    )
    assert mixed[[0, 1, 1000, 1001, 1002]].tolist() == [3, 1, 2, 3, 4]


def test_kernel_runs_once_when_multiple_struct_fields_are_selected(spark):
    def kernel(texts):
        return make_struct_array(first=texts, second=texts)

    df = make_df(spark, [("a", None)], "text string, other string")
    text_struct, other_struct = (
        map_text(name, kernel, "struct<first string, second string>")
        for name in df.columns
    )
    result_df = df.select(
        text_struct["first"], text_struct["second"], other_struct["first"]
    )
    assert get_physical_plan(result_df).count(") ArrowEvalPython") <= 2
    assert_rows_equal(result_df, [("a", "a", "")])


def test_task_releases_freed_kernel_memory_to_os(monkeypatch):
    def get_rss_bytes():
        return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

    def fragment_heap(texts):
        blocks = [np.ones(1 << 15, np.uint8) for _ in range(2048)]
        retained_blocks.extend(blocks[63::64])
        rss_peaks.append(get_rss_bytes())
        return texts

    retained_blocks, rss_peaks = [], []
    monkeypatch.setattr("pyspark.sql.functions.arrow_udf", lambda _: lambda func: func)
    monkeypatch.setattr("wakeline.llm.batches.valid_text", lambda _: [pa.array(["a"])])
    assert list(map_text("text", fragment_heap, "string")) == [pa.array(["a"])]
    assert get_rss_bytes() < rss_peaks[0] - (48 << 20)
