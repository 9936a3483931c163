import re
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from tests.support import (
    JULY_START_MS,
    MINUTE,
    assert_rows_equal,
    make_df,
    report,
    run_sql,
)
from wakeline.plans import streams_sql
from wakeline.schema import INGESTED_FIELDS, INGESTED_SCHEMA
from wakeline.sources.tables import load_reports, load_table
from wakeline.streaming import keyed_table
from wakeline.streaming.alerts import ReportingGaps, SpeedingEpisodes
from wakeline.streaming.inbox import read_inbox, replay
from wakeline.streaming.keyed_table import KeyedTable
from wakeline.streaming.traffic import HourlyStats, LatestPositions, ZoneOccupancy
from wakeline.streaming.validation import FileQuality, Preprocess

KEY_VALUE_SCHEMA = "key int, value string"


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes reports to the inbox, runs a job on pending input and returns its result."""
    batch_ids = count()

    def run(job, *rows):
        make_df(spark, rows).write.parquet(
            str(tmp_path / "inbox" / str(next(batch_ids)))
        )
        job.catch_up(
            read_inbox(spark, str(tmp_path / "inbox"), INGESTED_SCHEMA),
            state_partitions=2,
        )
        return job.result()

    return run


def at(minute, **overrides):
    return report(JULY_START_MS + minute * MINUTE, **overrides)


def collect_alerts_in_minutes(alerts, *columns):
    return [
        (
            (row.start_ts - JULY_START_MS) // MINUTE,
            (row.end_ts - JULY_START_MS) // MINUTE,
            *[row[name] for name in columns],
        )
        for row in alerts.collect()
    ]


def test_late_reports_split_and_retract_gaps(spark, tmp_path, deliver):
    job = ReportingGaps(spark, str(tmp_path / "out"))
    assert_rows_equal(
        collect_alerts_in_minutes(deliver(job, at(0), at(100), at(200))),
        [(0, 100), (100, 200)],
    )
    assert_rows_equal(
        collect_alerts_in_minutes(deliver(job, at(50))),
        [(0, 50), (50, 100), (100, 200)],
    )
    gap_filling_report = at(30)
    stationary_report = at(100, speed=0.0)
    assert_rows_equal(
        collect_alerts_in_minutes(deliver(job, gap_filling_report, stationary_report)),
        [(50, 100)],
    )


def test_late_reports_extend_and_merge_episodes(spark, awkward_dir, tmp_path, deliver):
    job = SpeedingEpisodes(
        spark, str(tmp_path / "out"), load_table(spark, awkward_dir, "sea_zones")
    )
    episodes = deliver(job, at(0, speed=20.0), at(20, speed=21.0))
    assert_rows_equal(
        collect_alerts_in_minutes(episodes, "instants", "speed_max"),
        [(0, 0, 1, 20.0), (20, 20, 1, 21.0)],
    )
    episodes = deliver(job, at(-5, speed=20.0), at(10, speed=20.0), at(20, speed=25.0))
    assert_rows_equal(
        collect_alerts_in_minutes(episodes, "instants", "speed_max"),
        [(-5, 20, 4, 25.0)],
    )


def test_alerts_span_month_boundaries(spark, awkward_dir, tmp_path, deliver):
    zones = load_table(spark, awkward_dir, "sea_zones")
    september_minute = 70 * 24 * 60
    episodes_job = SpeedingEpisodes(spark, str(tmp_path / "a"), zones)
    gaps_job = ReportingGaps(spark, str(tmp_path / "b"))
    assert collect_alerts_in_minutes(
        deliver(gaps_job, at(-4, speed=20.0), at(september_minute))
    ) == [(-4, september_minute)]
    assert collect_alerts_in_minutes(deliver(gaps_job, at(3, speed=20.0))) == [
        (3, september_minute)
    ]
    assert collect_alerts_in_minutes(deliver(episodes_job), "instants") == [(-4, 3, 2)]


@pytest.mark.parametrize(
    "job_type",
    [Preprocess, HourlyStats, ZoneOccupancy, ReportingGaps, SpeedingEpisodes],
)
def test_single_day_batch_prunes_other_months_and_uses_no_state_store(
    spark, awkward_dir, tmp_path, deliver, job_type
):
    ports = load_table(spark, awkward_dir, "sea_zones").withColumn("kind", lit("port"))
    zone_args = [ports] if job_type in (ZoneOccupancy, SpeedingEpisodes) else []
    job = job_type(spark, str(tmp_path / "out"), *zone_args)
    deliver(job, at(-9000, speed=20.0), at(9000, speed=20.0))
    june_files = [
        part
        for part in (tmp_path / "out").rglob("*.parquet")
        if re.search("=201806/|month=6/", str(part))
    ]
    for part in june_files:
        # Deliberately corrupt the file so that any scan of the June partition fails.
        part.write_bytes(bytes(part.stat().st_size))
    deliver(job, at(9000, speed=20.0), at(9001, speed=20.0))
    assert june_files and not (tmp_path / "out" / "checkpoint" / "state").exists()


def make_fail_once_job(job_type):
    """Return a job subclass that fails once, after writing its second batch but before the checkpoint commit."""

    class FailOnceJob(job_type):
        crashes = 0

        def store(self, batch, batch_id):
            super().store(batch, batch_id)
            if batch_id == 1 and not self.crashes:
                self.crashes += 1
                raise ConnectionError

        def catch_up(self, *args):
            try:
                super().catch_up(*args)
            except StreamingQueryException:
                super().catch_up(*args)

    return FailOnceJob


@pytest.mark.parametrize(
    ("job_type", "statement"),
    [
        (Preprocess, streams_sql.STREAM_PREPROCESS),
        (FileQuality, streams_sql.STREAM_FILE_QUALITY),
        (HourlyStats, streams_sql.STREAM_HOURLY_STATS),
        (LatestPositions, streams_sql.STREAM_LATEST_POSITIONS),
        (ReportingGaps, streams_sql.STREAM_REPORTING_GAPS),
        (ZoneOccupancy, streams_sql.STREAM_ZONE_OCCUPANCY),
        (SpeedingEpisodes, streams_sql.STREAM_SPEEDING_EPISODES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_exactly_once_with_out_of_order_input_and_crash(
    spark, awkward_dir, tmp_path, job_type, statement
):
    zone_args = (
        [load_table(spark, awkward_dir, "sea_zones")]
        if job_type in (ZoneOccupancy, SpeedingEpisodes)
        else []
    )
    job = make_fail_once_job(job_type)(spark, str(tmp_path), *zone_args)
    if job_type is FileQuality:
        result = replay(
            job, load_table(spark, awkward_dir, "raw_lines"), ["line_no"], deliveries=3
        )
    else:
        result = replay(
            job, load_reports(spark, awkward_dir), INGESTED_FIELDS, deliveries=3
        )
    expected = run_sql(awkward_dir, statement)
    assert job.crashes == 1
    assert_rows_equal(result.select(expected.column_names), expected)


def test_keyed_table_reads_from_latest_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "BATCHES_PER_SNAPSHOT", 2)
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(0, make_df(spark, [(1, "a"), (2, "b"), (3, "c")], KEY_VALUE_SCHEMA))
    table.replace(
        1,
        make_df(spark, [(2, "b"), (3, "c")], KEY_VALUE_SCHEMA),
        make_df(spark, [(3, None)], KEY_VALUE_SCHEMA),
    )
    for _ in range(2):
        table.replace(
            2,
            make_df(spark, [(1, "a")], KEY_VALUE_SCHEMA),
            make_df(spark, [(4, "d")], KEY_VALUE_SCHEMA),
        )
    table.upsert(3, make_df(spark, [(2, "back")], KEY_VALUE_SCHEMA))

    assert_rows_equal(table.read(), [(2, "back"), (3, None), (4, "d")])
    assert {path.split("/")[-2][-10:] for path in table.read().inputFiles()} == {
        "2-snapshot",
        "03-changes",
    }
    assert_rows_equal(
        table.read_before(2, make_df(spark, [(1,), (2,), (4,)], "key int")), [(1, "a")]
    )


def test_snapshots_only_modified_partitions_even_if_empty(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "BATCHES_PER_SNAPSHOT", 1)
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], part=col("key") % 2
    )
    table.upsert(0, make_df(spark, [(1, "a"), (2, "b")], KEY_VALUE_SCHEMA))
    table.replace(
        1,
        make_df(spark, [(1, "a")], KEY_VALUE_SCHEMA),
        make_df(spark, [], KEY_VALUE_SCHEMA),
    )
    assert_rows_equal(table.read(), [(2, "b")])
    assert [
        snapshot_dir.parent.name for snapshot_dir in tmp_path.glob("*/*-snapshot")
    ] == ["part=1"]


def test_read_ignores_uncommitted_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(0, make_df(spark, [(1, "a")], KEY_VALUE_SCHEMA))
    uncommitted_df = make_df(
        spark,
        [(1, "b", False, 1)],
        f"{KEY_VALUE_SCHEMA}, withdrawn boolean, version bigint",
    )
    uncommitted_df.write.parquet(str(tmp_path / "part=0" / f"batch={1:012d}-changes"))
    assert_rows_equal(table.read(), [(1, "a")])
