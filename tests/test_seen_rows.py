"""Tests for the shuffle and broadcast cost of streaming deduplication."""

from tests.support import DAY, JULY_START_MS, NAN, assert_rows_equal, make_df, report
from wakeline.schema import REPORT_SCHEMA
from wakeline.streaming import seen_rows
from wakeline.streaming.validation import Preprocess


def test_stores_deduplication_state_without_second_shuffle(
    spark, tmp_path, monkeypatch
):
    write_calls = []
    monkeypatch.setattr(
        seen_rows, "write_partitioned", lambda *args: write_calls.append(args)
    )
    job = Preprocess(spark, str(tmp_path))
    for batch_id, rows in enumerate(
        [[report(), report(JULY_START_MS - DAY)], [report(), report(JULY_START_MS + 1)]]
    ):
        job.store(job.changes(make_df(spark, rows)), batch_id)
    assert not write_calls
    expected = [
        ("clean", JULY_START_MS - DAY),
        ("clean", JULY_START_MS),
        ("clean", JULY_START_MS + 1),
        ("quarantine", JULY_START_MS),
    ]
    assert_rows_equal(job.result().select("destination", "timestamp"), expected)


def test_large_batch_broadcasts_only_previously_seen_hashes(
    spark, tmp_path, monkeypatch
):
    original_broadcast = seen_rows.broadcast_within_limit
    hash_counts = []

    def broadcast_spy(hashes, size_bytes):
        hash_counts.append(hashes.count())
        return original_broadcast(hashes, size_bytes)

    monkeypatch.setattr(seen_rows, "broadcast_within_limit", broadcast_spy)
    monkeypatch.setattr(seen_rows, "SMALL_BATCH_ROWS", 10)
    dedup_store = seen_rows.DeduplicationStore(spark, str(tmp_path), REPORT_SCHEMA)
    duplicate_rows = [report(), report(None, None), report(speed=NAN)]
    new_rows = [report(JULY_START_MS + n) for n in range(2, 500)]
    dedup_store.add(0, make_df(spark, [*duplicate_rows, report(JULY_START_MS + 1)]))
    assert_rows_equal(
        dedup_store.resembling(1, make_df(spark, duplicate_rows * 2 + new_rows)),
        [row[:-1] for row in duplicate_rows],
    )
    assert_rows_equal(dedup_store.resembling(1, make_df(spark, new_rows)), [])
    assert hash_counts == [3, 0]
