"""Tests that ingestion drops no input files or data lines. The malformed lines are synthetic."""

import os
import time

import pytest

from tests.support import JULY_START_MS, assert_rows_equal, make_df
from wakeline.functions.raw_layout import HEADER
from wakeline.plans import preprocessing, quality, streams
from wakeline.schema import RAW_LINE_SCHEMA, REPORT_FIELDS
from wakeline.session import session_settings
from wakeline.sources.raw_csv import read_raw_files
from wakeline.streaming.inbox import read_raw_inbox
from wakeline.streaming.traffic import LatestPositions
from wakeline.streaming.validation import Preprocess

FILE_NAMES = ["a [1].csv", "_b.csv", ".c.csv", "2018-07-01T00:00.csv", "_é %41+=@.csv"]
PLACE = (23.5, 37.5)
NO_MOVEMENT = (None, None, None)
LINES = {
    "1,wide,23.5,37.5" + "," * 1_000_000: (1, "wide", *PLACE, *NO_MOVEMENT),
    '2,"a ""quoted"", wide",23.5,37.5,"",5,90'
    + ",x" * 30_000: (2, 'a "quoted", wide', *PLACE, None, 5.0, 90.0),
    "3,in\rside,23.5,37.5,,,": (3, "in\rside", *PLACE, *NO_MOVEMENT),
    "#4,no comment,23.5,37.5,,,7": (None, "no comment", *PLACE, None, None, 7.0),
    "\t": (None,) * 7,
}


@pytest.fixture(scope="module")
def odd_lines_dir(spark, tmp_path_factory):
    """Write a raw lines table with the same lines in an LF file and a CRLF file."""
    data_dir = tmp_path_factory.mktemp("lines")
    lines = [HEADER, "", *LINES, "  "]
    line_suffixes = {"lf.csv": "", "_crlf.csv": "\r"}
    rows = [
        (name, line_no, line + suffix)
        for name, suffix in line_suffixes.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    make_df(spark, rows, RAW_LINE_SCHEMA).write.parquet(
        str(data_dir / "raw_lines.parquet")
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "plan", [preprocessing.parse_raw_files, streams.stream_raw_files]
)
def test_parses_one_row_per_data_line(spark, odd_lines_dir, plan):
    assert_rows_equal(
        plan(spark, odd_lines_dir).select(*REPORT_FIELDS), [*LINES.values()] * 2
    )


def test_quality_reports_cover_same_data_lines_as_parser(spark, odd_lines_dir):
    malformed_df = quality.malformed_lines(spark, odd_lines_dir).select(
        "line_no", "field_count", "bad_fields"
    )
    assert_rows_equal(
        malformed_df,
        [
            (3, 1_000_004, []),
            (4, 30_007, []),
            (6, 7, ["timestamp"]),
            (7, 1, ["timestamp"]),
        ]
        * 2,
    )
    assert_rows_equal(
        streams.stream_file_quality(spark, odd_lines_dir),
        [("lf.csv", 5, 2, 0, 0), ("_crlf.csv", 5, 2, 0, 0)],
    )


def test_header_is_first_non_blank_line_across_input_splits(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "  \n" * 500 + "".join(f"{number}\n" for number in range(1000))
    )
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        assert_rows_equal(
            read_raw_files(spark, str(tmp_path)).select("timestamp"),
            [(n,) for n in range(1, 1000)],
        )


def write_raw_files(directory, names):
    directory.mkdir(parents=True, exist_ok=True)
    for name in names:
        (directory / name).write_text(f"{HEADER}\n{JULY_START_MS},{name},23.5,37.5\n")


@pytest.mark.parametrize("pattern", ["raw", "raw/*.csv", "{r?w/*,missing/*}"])
def test_reads_files_with_hidden_or_special_names(spark, tmp_path, pattern):
    write_raw_files(
        tmp_path / "raw", [*FILE_NAMES, "_sample.csv", "_SUCCESS", ".d.csv.partial"]
    )
    df = read_raw_files(spark, f"{tmp_path}/{pattern}", full_paths=True).select(
        "vessel_id", "source_file"
    )
    assert_rows_equal(
        df, [(name, f"file:{tmp_path}/raw/{name}") for name in FILE_NAMES]
    )


@pytest.mark.parametrize(
    ("job_type", "column"),
    [(Preprocess, "source_file"), (LatestPositions, "vessel_id")],
)
def test_restarted_stream_reads_each_file_once_regardless_of_name_or_age(
    spark, tmp_path, job_type, column
):
    job = job_type(spark, str(tmp_path / "out"))
    inbox = tmp_path / "inbox"
    write_raw_files(inbox, FILE_NAMES[:2])
    job.catch_up(read_raw_inbox(spark, str(inbox)), state_partitions=2)
    write_raw_files(inbox / "late", [*FILE_NAMES[2:], "old.csv"])
    os.utime(inbox / "late" / "old.csv", (time.time() - 31 * 86_400,) * 2)
    job.catch_up(read_raw_inbox(spark, str(inbox)))
    assert_rows_equal(
        job.result().select(column), [(name,) for name in [*FILE_NAMES, "old.csv"]]
    )
