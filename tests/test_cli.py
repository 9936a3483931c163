from tests.support import JULY_START_MS, make_df, report
from wakeline.functions.raw_layout import HEADER
from wakeline.schema import RAW_LINE_SCHEMA

LONG_ID = "f" * 64


def write_csv(path, *lines):
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join([HEADER, *lines]))


def test_end_to_end_from_raw_lines_to_queries(spark, wakeline, tmp_path):
    valid_lines = [
        f"{JULY_START_MS},{LONG_ID},23.5,37.5,1,16,1",
        f"{JULY_START_MS + 1},b,23.7,37.5,1,4,1",
        f"{JULY_START_MS - 1},b,23,37,1,9,1",
    ]
    lines = [
        ("july.csv", n, line) for n, line in enumerate([HEADER, *valid_lines, ","])
    ]
    make_df(spark, lines, RAW_LINE_SCHEMA).write.parquet(f"{tmp_path}/lines")
    assert "|july.csv|5|" in wakeline(
        f"land --lines {tmp_path}/lines --raw-dir {tmp_path}/raw"
    )
    wakeline(f"sample --input {tmp_path}/raw --raw-dir {tmp_path}/raw --size 2")
    output = wakeline(
        f"preprocess --input '{tmp_path}/raw/*.csv' --output-base {tmp_path}/out"
    )
    assert output.splitlines()[:3] == [
        "total_records:4",
        "clean_records:3",
        "quarantine_records:1",
    ]

    input_arg = f"--input {tmp_path}/out/clean"
    assert wakeline(f"count {input_arg} --year 2018 --month 7 --vessel-id ''") == "2\n"
    assert (
        wakeline(f"count {input_arg} --where 'lon > 23' --where 'speed < 10'") == "1\n"
    )
    fastest = wakeline(
        f"show {input_arg} --select 'vessel_id, speed,' --sort-by speed --sort-desc --limit 1"
    )
    assert f"|{LONG_ID}|16.0|" in fastest
    assert "|quality_has_soft_issues|" in wakeline(f"show {input_arg} --select '*'")
    monthly_stats = wakeline(
        f"stats {input_arg} --group-by month --order-by records --order-desc"
    )
    assert "|7|2|4.0|16.0|10.0|6.0|\n|6|1|" in monthly_stats
    assert "|3|" in wakeline(f"stats {input_arg} --group-by , --metrics ''")
    wakeline(f"export {input_arg} --min-speed 9 --output {tmp_path}/export")
    assert spark.read.csv(f"{tmp_path}/export", header=True).count() == 2
    assert f"|{tmp_path}/out/clean|4|" in wakeline(f"size {tmp_path}/out/clean")

    assert "Missing columns in input dataset: Speed" in wakeline(
        f"show {input_arg} --sort-by Speed", status=1
    )
    assert "knots" in wakeline(f"count {input_arg} --where 'knots > 1'", status=1)
    error_output = wakeline(
        f"preprocess --input {tmp_path}/raw --output-base {tmp_path}/out --mode error",
        status=1,
    )
    assert "exists" in error_output


def test_store_maintenance_commands(wakeline, tmp_path):
    write_csv(tmp_path / "first" / "a.csv", f"{JULY_START_MS},v,23,37,1,1,1")
    write_csv(
        tmp_path / "second" / "b.csv",
        f"{JULY_START_MS},v,23,37,1,2,1",
        f"{JULY_START_MS + 1},v,23,37,1,1,1",
    )
    wakeline(f"preprocess --input {tmp_path}/first --output-base {tmp_path}")
    load_args = f"--store {tmp_path}/clean --input {tmp_path}/second"
    count_command = f"count --input {tmp_path}/clean"

    assert "|2018|7|0|2|1|" in wakeline(f"reconcile {load_args}")
    wakeline(f"append {load_args}")
    assert "|2018|7|3|3|" in wakeline(f"compact --store {tmp_path}/clean")
    assert "|unchanged|2|" in wakeline(f"upsert {load_args}")
    assert wakeline(count_command) == "2\n"
    wakeline(
        f"replace-months --store {tmp_path}/clean --input {tmp_path}/first --months 2018-07"
    )
    assert wakeline(count_command) == "1\n"


def test_resume_loads_new_file_with_same_name_as_processed_file(wakeline, tmp_path):
    for folder, lines in (
        ("d1", [f"{JULY_START_MS},v,23,37"]),
        ("d2", [f"{JULY_START_MS},v,23,37", f"{JULY_START_MS},w,23,37"]),
    ):
        write_csv(tmp_path / folder / "st1.csv", *lines)
        output = wakeline(
            f"resume --input '{tmp_path}/d?/*.csv' --output-base {tmp_path}/out"
        )
    assert output.split()[:3] == [
        "finished_files:2",
        "total_records:3",
        "clean_records:2",
    ]


def test_resume_loads_csv_files_in_batches(wakeline, tmp_path):
    for name in ("a b.csv", "c.csv"):
        write_csv(tmp_path / "raw" / name, f"{JULY_START_MS},v,23,37,511,1,1")
    output = wakeline(
        f"resume --input {tmp_path}/raw --output-base {tmp_path} --files-per-batch 1"
    )
    assert [line for line in output.split() if not line.endswith(":0")] == [
        "finished_files:2",
        "total_records:2",
        "clean_records:1",
        "quarantine_records:1",
        "invalid_heading_records:2",
        "duplicate_records:1",
    ]
    assert wakeline(f"count --input {tmp_path}/clean --month 7") == "1\n"
    assert f"|v|1|{JULY_START_MS}|{JULY_START_MS}|1|" in wakeline(
        f"query vessel_trips --data-dir {tmp_path}"
    )


def test_stream_reads_from_inbox(spark, wakeline, tmp_path):
    make_df(spark, [report(), report(JULY_START_MS + 1)]).write.parquet(
        f"{tmp_path}/inbox/first"
    )
    path_args = f"--inbox {tmp_path}/inbox --output {tmp_path}/live"
    assert f"|{JULY_START_MS + 1}|v|" in wakeline(
        f"stream latest-positions {path_args}"
    )
    assert "needs --zones" in wakeline(f"stream zone-occupancy {path_args}", status=1)


def test_stream_preprocesses_raw_files_incrementally(wakeline, tmp_path):
    command = f"stream preprocess --csv --inbox {tmp_path}/raw --output {tmp_path}/out"
    write_csv(tmp_path / "raw/b.csv", f"{JULY_START_MS},a,23,37,1,9,1")
    write_csv(tmp_path / "raw/b_sample.csv", f"{JULY_START_MS},skipped,23,37,1,9,1")
    wakeline(command)
    write_csv(
        tmp_path / "raw/a.csv",
        f"{JULY_START_MS},a,23,37,1,9,1",
        f"{JULY_START_MS + 1},a,23,37,1,9,1",
    )
    assert wakeline(command).count("[duplicate_row]") == 1
    assert wakeline(f"count --input {tmp_path}/out/clean") == "2\n"


def test_run_reports_and_predefined_queries(spark, wakeline, awkward_dir, tmp_path):
    runs_arg = f"--runs-dir {awkward_dir}/run_files.parquet"
    output = wakeline(
        f"run-report {runs_arg} --output-root {tmp_path}/reports --latest-only"
    )
    assert f"report:{tmp_path}/reports/" in output
    wakeline(f"run-summaries {runs_arg} --output {tmp_path}/summaries")
    assert "\ncolumn_profile:Gaps" in wakeline("queries")
    assert "no query named profile" in wakeline(
        f"query profile --data-dir {awkward_dir}", status=1
    )
    assert "|field_name|" in wakeline(f"query column_profile --data-dir {awkward_dir}")
    wakeline(
        f"query feed_outage_days --data-dir {awkward_dir} --output {tmp_path}/days"
    )
    assert spark.read.parquet(f"{tmp_path}/days").count() == 365
