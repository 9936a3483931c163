from tests.support import JULY_START_MS, assert_rows_equal, make_df, report
from wakeline.functions.clock import epoch_ms
from wakeline.operators.clocks import WEEK_ROLLOVER_MS, repair_clocks
from wakeline.operators.run_timings import estimate_break_even


def test_clock_repair_is_idempotent_and_applies_only_plausible_corrections(spark):
    min_ts = epoch_ms(2017, 7)
    max_ts = epoch_ms(2018, 9) - 1
    unchanged = {min_ts: "plausible", max_ts: "plausible", None: "unchecked"}
    unchanged |= dict.fromkeys(
        [min_ts - 1, max_ts + 1, 2**63 - 1, -(2**63)], "implausible"
    )
    repairable = {
        JULY_START_MS // 1000: "seconds",
        JULY_START_MS - WEEK_ROLLOVER_MS: "rollover",
        JULY_START_MS + WEEK_ROLLOVER_MS: "rollover",
    }
    rows = [
        report(ts, file="2018-13/2018-07_2019-01.csv")
        for ts in [*unchanged, *repairable]
    ] + [report(5, file="x.csv")]

    repaired_df = repair_clocks(make_df(spark, rows))
    expected = [
        (ts, ts if ts in unchanged else JULY_START_MS, status)
        for ts, status in (unchanged | repairable).items()
    ]
    assert_rows_equal(
        repaired_df.select("reported_ts", "timestamp", "clock_status"),
        [*expected, (5, 5, "unchecked")],
    )
    assert_rows_equal(
        repair_clocks(repaired_df).select("timestamp"), repaired_df.select("timestamp")
    )


def test_break_even_is_intersection_of_standalone_and_cluster_fits(spark):
    timings = [
        ("standalone", 1, 6.0),
        ("standalone", 3, 14.0),
        ("cluster", 1, 15.0),
        ("cluster", 2, 16.0),
    ]
    runs = [
        (f"{job}{n}", f"{job}_{gib}gb", gib, mode, seconds)
        for job in "ab"
        for n, (mode, gib, seconds) in enumerate(timings)
    ]
    runs_df = make_df(
        spark,
        runs[:-1],
        "run_dir string, benchmark_name string, gib long, mode string, seconds double",
    )
    iterations_df = runs_df.selectExpr(
        "run_dir",
        "mode",
        "seconds AS duration_seconds",
        "0 return_code",
        "false dry_run",
    )
    sizes_expr = "named_struct('processed', named_struct('content_size_bytes', gib * 1073741824)) AS data_sizes"
    break_even_df = estimate_break_even(
        iterations_df, runs_df.selectExpr("run_dir", "benchmark_name", sizes_expr)
    )
    assert_rows_equal(
        break_even_df,
        [("a", 2.0, 4.0, 14.0, 1.0, 4.0), ("b", 2.0, 4.0, None, None, None)],
    )
