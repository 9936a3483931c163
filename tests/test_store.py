import pytest

from tests.support import (
    DAY,
    JULY_START_MS,
    NAN,
    assert_rows_equal,
    make_df,
    report,
    collect_rows,
    run_sql,
)
from wakeline.jobs import store as store_jobs
from wakeline.jobs.preprocess import preprocess_reports
from wakeline.jobs.resumable import ResumableLoad
from wakeline.jobs.store import PositionStore
from wakeline.plans.store import compact_store
from wakeline.plans.store_sql import COMPACTED_MONTHS
from wakeline.schema import INGESTED_FIELDS

JUNE = JULY_START_MS - DAY
AUGUST = JULY_START_MS + 40 * DAY
STORED = [
    report(JUNE),
    report(JUNE),
    report(JULY_START_MS, heading=None, speed=NAN),
    report(AUGUST),
]


@pytest.fixture
def store(spark, tmp_path):
    return PositionStore.create(make_df(spark, STORED), str(tmp_path / "store"))


def content(store):
    return store.read().select(*INGESTED_FIELDS)


def list_partition_files(tmp_path, month="*"):
    return set((tmp_path / "store").glob(f"year=2018/month={month}/*.parquet"))


def test_append_adds_only_new_records_without_rewriting_files(spark, store, tmp_path):
    duplicate_row = report(JULY_START_MS, heading=511.0, speed=NAN, file="n")
    new_row = report(JULY_START_MS + 1, file="n")
    incoming_df = make_df(spark, [duplicate_row, new_row, report(None)])
    files_before = list_partition_files(tmp_path)
    store.append_new(incoming_df)
    files_after = list_partition_files(tmp_path)
    store.append_new(incoming_df)
    assert files_before < files_after == list_partition_files(tmp_path)
    assert_rows_equal(content(store), [*STORED, report(JULY_START_MS + 1, file="n")])


def test_replace_months_overwrites_only_target_partitions_even_with_no_valid_rows(
    spark, store, tmp_path
):
    incoming_df = make_df(
        spark,
        [
            report(JULY_START_MS + 5, file="n"),
            report(AUGUST + 5, file="n"),
            report(JUNE, lon=999.0),
        ],
    )
    august_files = list_partition_files(tmp_path, 8)
    for _ in range(2):
        store.replace_months(incoming_df, [(2018, 6), (2018, 7)])
        assert_rows_equal(
            content(store), [report(JULY_START_MS + 5, file="n"), report(AUGUST)]
        )
    assert list_partition_files(tmp_path, 8) == august_files


def test_upsert_applies_corrections_and_is_idempotent(spark, store, tmp_path):
    corrections = [
        report(speed=speed, file=file)
        for speed, file in ((1.0, "m"), (None, "n"), (NAN, "n"), (7.0, "n"))
    ]
    incoming_df = make_df(spark, [*corrections, report(JULY_START_MS + 1, file="n")])
    assert_rows_equal(
        store.upsert(incoming_df).select("timestamp", "outcome"),
        [(JULY_START_MS, "updated"), (JULY_START_MS + 1, "inserted")],
    )
    files_after = list_partition_files(tmp_path)
    assert {row.outcome for row in store.upsert(incoming_df).collect()} == {"unchanged"}
    assert list_partition_files(tmp_path) == files_after

    merged_rows = [
        report(JUNE),
        report(speed=7.0, file="n"),
        report(JULY_START_MS + 1, file="n"),
        report(AUGUST),
    ]
    assert_rows_equal(content(store), [report(JUNE), *merged_rows])
    store.upsert(incoming_df, all_months=True)
    assert_rows_equal(content(store), merged_rows)


def test_compaction_keeps_duplicate_from_first_file_and_backs_up_table(spark, tmp_path):
    store = PositionStore.create(
        make_df(spark, [report(file="b"), report(file="a")]), str(tmp_path / "store")
    )
    store.append_new(make_df(spark, [report(JULY_START_MS + 1, "w")]))
    assert_rows_equal(
        store.compact(), [(2018, 7, 3, 2, 2, JULY_START_MS, JULY_START_MS + 1, 1)]
    )
    assert_rows_equal(
        content(store), [report(file="a"), report(JULY_START_MS + 1, "w")]
    )
    (backup_path,) = tmp_path.glob("store.before-*")
    assert spark.read.parquet(str(backup_path)).count() == 3
    assert_rows_equal(store.compact().select("rows_before", "rows_after"), [(2, 2)])


def test_failed_compaction_leaves_table_unchanged(store, monkeypatch):
    monkeypatch.setattr(store_jobs, "write_partitioned", lambda df, path: None)
    with pytest.raises(Exception, match="compacting"):
        store.compact()
    assert_rows_equal(content(store), STORED)


@pytest.mark.parametrize("tables", ["gulf_dir", "awkward_dir"])
def test_compaction_report_matches_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    monthly_stats = collect_rows(compact_store(spark, data_dir))
    assert_rows_equal(
        [row[:-1] for row in monthly_stats], run_sql(data_dir, COMPACTED_MONTHS)
    )
    assert all(row[-1] >= 1 for row in monthly_stats)


def test_all_write_operations_preserve_clean_table_columns(spark, tmp_path):
    preprocess_reports(make_df(spark, STORED), str(tmp_path))
    store = PositionStore(spark, str(tmp_path / "clean"))
    columns = store.read().columns
    store.append_new(make_df(spark, [report(JULY_START_MS + 1, speed=-1.0)]))
    store.upsert(make_df(spark, [report(JUNE, heading=511.0)]))
    store.replace_months(make_df(spark, [report(AUGUST + 1)]), [(2018, 8)])
    store.compact()
    assert store.read().columns == columns
    flags = store.read().select("timestamp", "quality_has_soft_issues")
    assert_rows_equal(
        flags,
        [
            (JUNE, True),
            (JULY_START_MS, False),
            (JULY_START_MS + 1, True),
            (AUGUST + 1, False),
        ],
    )


def test_batch_loaded_table_requires_compaction_before_append(spark, tmp_path):
    load = ResumableLoad(
        make_df(spark, [report(), report(JULY_START_MS + 1, file="b.csv")]),
        str(tmp_path),
        files_per_batch=1,
    )
    load.run()
    store = PositionStore(spark, load.outputs.clean)
    incoming_df = make_df(spark, [report(), report(JULY_START_MS + 2)])
    with pytest.raises(ValueError, match="compact it"):
        store.append_new(incoming_df)
    store.compact()
    store.append_new(incoming_df)
    assert_rows_equal(
        store.read().select("timestamp"),
        [(JULY_START_MS,), (JULY_START_MS + 1,), (JULY_START_MS + 2,)],
    )
