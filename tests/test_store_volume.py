"""Tests for the shuffle and write volume of upserts."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, sha2

from tests.support import (
    JULY_START_MS,
    SQL_STATEMENTS,
    assert_rows_equal,
    make_df,
    get_physical_plan,
    report,
    run_sql,
)
from wakeline.functions.clock import month_partition_columns
from wakeline.jobs.store import PositionStore
from wakeline.operators import floods
from wakeline.plans.store import upsert_corrections
from wakeline.sources.partitioned import write_in_place


def test_upsert_shuffles_once(spark, tmp_path, monkeypatch):
    store = PositionStore.create(
        make_df(spark, [report(), report(JULY_START_MS + 1)]), str(tmp_path / "store")
    )
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    store.upsert(make_df(spark, [report(speed=7.0), report(JULY_START_MS + 2)]))
    assert [plan.count(") Exchange") for plan in plans] == [1, 0]
    assert_rows_equal(
        store.read().select("timestamp", "speed"),
        [(JULY_START_MS, 7.0), (JULY_START_MS + 1, 5.0), (JULY_START_MS + 2, 5.0)],
    )


@pytest.mark.parametrize("flood_rows", [1, 3])
def test_upsert_with_skewed_keys_matches_reference_sql(
    spark, awkward_dir, monkeypatch, flood_rows
):
    monkeypatch.setattr(floods, "SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(floods, "MIN_FLOOD_ROWS", flood_rows)
    assert_rows_equal(
        upsert_corrections(spark, awkward_dir),
        run_sql(awkward_dir, SQL_STATEMENTS["upsert_corrections"]),
    )


def test_high_cardinality_vessel_ids_are_dictionary_encoded(spark, tmp_path):
    vessel_id = sha2(
        (pmod(F.hash("id"), lit(3000)) + floor(col("id") / 10)).cast("string"), 256
    )
    df = (
        spark.range(400_000, numPartitions=1)
        .select(JULY_START_MS + col("id"), vessel_id)
        .toDF("timestamp", "vessel_id")
    )
    write_in_place(df.withColumns(month_partition_columns()), str(tmp_path / "store"))
    assert (
        sum(part.stat().st_size for part in tmp_path.rglob("*.parquet")) < 400_000 * 16
    )
