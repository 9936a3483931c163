import pytest
from pyspark.sql.functions import col, count, count_if, isnull, lit, spark_partition_id

from tests.support import JULY_START_MS, NAN, assert_rows_equal, make_df, report
from wakeline.operators import classify, quality_report
from wakeline.schema import INGESTED_FIELDS
from wakeline.session import session_settings
from wakeline.sources.tables import load_reports

MISSING = "missing_required"
GEO = "invalid_geo"
COPY = "duplicate_row"
# Each case is (report, expected reason codes, expected soft-issue flag).
CASES = [
    (report(file="b.csv"), [COPY], False),
    (report(file="a.csv"), [], False),
    (report(timestamp=None), [MISSING], False),
    (report(vessel_id=None), [MISSING], False),
    (report(vessel_id="   "), [MISSING], False),
    (report(vessel_id="\t"), [], False),
    (report(lon=None), [MISSING], False),
    (report(lat=None), [MISSING], False),
    (report(lon=180.0, lat=-90.0, heading=0.0, speed=0.0, course=360.0), [], False),
    (report(lon=180.0001), [GEO], False),
    (report(lon=180.0001), [GEO, COPY], False),
    (report(timestamp=None, lat=-90.5), [MISSING, GEO], False),
    (report(timestamp=None, lat=-90.5), [MISSING, GEO, COPY], False),
    (report(speed=-0.1), [], True),
    (report(heading=511.0, course=-1.0), [], True),
    (report(heading=None, speed=None, course=None), [], False),
    (report(lon=NAN), [GEO], False),
    (report(speed=NAN), [], False),
    (report(speed=NAN, file="b.csv"), [COPY], False),
]


@pytest.fixture
def reports(spark):
    return make_df(spark, [row for row, _, _ in CASES])


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_assigns_reason_codes_with_and_without_ansi_mode(spark, reports, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        quality_columns = ("quarantine_reason_codes", "quality_has_soft_issues")
        classified_df = classify.classify(reports).select(
            *INGESTED_FIELDS, *quality_columns
        )
        assert_rows_equal(
            classified_df,
            [(*row, codes, has_soft_issues) for row, codes, has_soft_issues in CASES],
        )


def test_summary_and_reason_counts_match_for_raw_and_classified_input(reports):
    summary = quality_report.summarize(reports)
    assert_rows_equal(summary, [(19, 7, 12, 1, 1, 1, 7, 5, 4)])
    assert_rows_equal(
        quality_report.summarize_classified(classify.judge(reports)), summary
    )
    assert_rows_equal(
        quality_report.reason_counts(summary),
        [(MISSING, 7), (GEO, 5), (COPY, 4)],
        ordered=True,
    )


def test_invalid_movement_values_are_nulled_only_in_clean_rows(spark):
    classified_df = classify.judge(
        make_df(
            spark,
            [report(heading=511.0, speed=-1.0)] * 2
            + [report(heading=400.0, speed=-2.0)],
        )
    )
    columns = ["heading", "speed", "course", "invalid_heading"]
    assert_rows_equal(
        classify.select_clean_rows(classified_df).select(columns),
        [(None, None, 90.0, True)] * 2,
    )
    assert_rows_equal(
        classify.select_quarantine_rows(classified_df).select(columns),
        [(511.0, -1.0, 90.0, True)],
    )


def test_build_clean_table_matches_select_clean_rows(spark, awkward_dir):
    reports = load_reports(spark, awkward_dir)
    assert_rows_equal(
        classify.build_clean_table(reports),
        classify.select_clean_rows(classify.judge(reports)),
    )


def test_hot_key_duplicates_are_spread_across_partitions(spark):
    values = [lit(value).alias(name) for name, value in zip(INGESTED_FIELDS, report())]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        classified_df = classify.classify(spark.range(3_000_000).select(*values))
        partition_counts = (
            classified_df.groupBy(spark_partition_id())
            .agg(count("*"), count_if(~col(COPY)))
            .collect()
        )
    assert sum(row[1] for row in partition_counts) == 3_000_000
    assert sum(row[2] for row in partition_counts) == 1
    assert max(row[1] for row in partition_counts) < 900_000


def test_previously_loaded_record_is_flagged_as_duplicate(spark):
    df = make_df(
        spark,
        [
            report(file=None),
            report(),
            report(JULY_START_MS + 1),
            report(JULY_START_MS + 2, file=None),
        ],
    )
    classified_df = classify.judge(df, loaded_before=isnull("source_file"))
    assert_rows_equal(
        classified_df.select("timestamp", COPY),
        [(JULY_START_MS, True), (JULY_START_MS + 1, False)],
    )
