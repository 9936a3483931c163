from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PythonException

from tests.awkward_data import EDGE_CASE_IDS
from tests.support import JULY_START_MS, NAN, assert_rows_equal, make_df, report
from wakeline.functions.raw_layout import HEADER
from wakeline.operators.storage import compute_folder_sizes
from wakeline.schema import RAW_LINE_SCHEMA
from wakeline.sources import raw_csv, scratch
from wakeline.sources.landing import land_files, verify_landing
from wakeline.sources.listing import list_tree

LINE = f"{JULY_START_MS},v,23.5,37.5,90,5,90"


def test_landing_reassembles_chunks_and_overwrites_existing_file(spark, tmp_path):
    lines = [HEADER, "", "é\U0001f6a2", "  ", *map(str, range(50)), "again", "again"]
    (tmp_path / "a.csv").write_text("from an earlier delivery " * 100)
    (tmp_path / "other.csv").write_text("untouched")
    rows = [("a.csv", 3 * n + 5, line) for n, line in enumerate(lines)][::-1] + [
        ("_hidden é.gz", 1, "x")
    ]

    for _ in range(2):
        manifest = land_files(
            make_df(spark, rows, RAW_LINE_SCHEMA), str(tmp_path), lines_per_piece=7
        )
        verify_landing(manifest, str(tmp_path))

    content = "".join(f"{line}\n" for line in lines).encode()
    files = {path.name: path.read_bytes() for path in tmp_path.iterdir()}
    assert files == {
        "a.csv": content,
        "other.csv": b"untouched",
        "_hidden é.gz": b"x\n",
    }
    assert_rows_equal(
        manifest,
        [
            ("a.csv", len(lines), len(content), True, True),
            ("_hidden é.gz", 1, 2, False, False),
        ],
    )


def test_verify_landing_detects_corrupt_file(spark, tmp_path):
    manifest = land_files(
        make_df(spark, [("a.csv", 1, HEADER)], RAW_LINE_SCHEMA), str(tmp_path)
    )
    (tmp_path / "a.csv").write_text("cut")
    with pytest.raises(OSError, match="a.csv"):
        verify_landing(manifest, str(tmp_path))


def test_landing_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="Not a bare file name"):
        land_files(
            make_df(spark, [("../escaped.csv", 1, "x")], RAW_LINE_SCHEMA),
            str(tmp_path / "raw"),
        )
    assert not (tmp_path / "escaped.csv").exists()


def test_exclude_pattern_matches_anywhere_in_path(spark, tmp_path):
    for name in (
        "raw/a.csv",
        "raw/b_sample.csv",
        "raw/c_SAMPLE.csv",
        "raw/d.txt",
        "my samples/e.csv",
    ):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(f"{HEADER}\n{LINE}\n")

    def collect_source_files(**options):
        df = raw_csv.read_raw_files(spark, f"{tmp_path}/*/*.csv", **options)
        return sorted(row.source_file for row in df.collect())

    assert collect_source_files() == ["a.csv", "c_SAMPLE.csv"]
    assert collect_source_files(exclude="") == [
        "a.csv",
        "b_sample.csv",
        "c_SAMPLE.csv",
        "e.csv",
    ]
    assert collect_source_files(exclude="/raw/", full_paths=True) == [
        f"file:{tmp_path}/my samples/e.csv"
    ]


def test_excluded_file_is_never_opened(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n{LINE}\n")
    # This file is deliberately invalid gzip, so reading it would fail.
    (tmp_path / "sample.csv.gz").write_text("not gzip")
    assert_rows_equal(raw_csv.read_raw_files(spark, str(tmp_path)), [report()])


def test_export_round_trip_is_lossless(spark, tmp_path):
    vessel_ids = (*EDGE_CASE_IDS, '"', "\\", "cr\ralone", "x" * 50_000)
    rows = [
        report(-n, vessel_id, 1e-5, 0.1 + 0.2, None, NAN, float("inf"))
        for n, vessel_id in enumerate(vessel_ids)
    ]
    raw_csv.write_export(make_df(spark, rows), str(tmp_path / "export"))
    assert_rows_equal(
        raw_csv.read_export(spark, str(tmp_path / "export")), [row[:7] for row in rows]
    )


def test_sample_file_uses_raw_layout_and_is_excluded_from_ingestion(spark, tmp_path):
    df = make_df(spark, [report(heading=None), (None,) * 7 + ("a.csv",)])
    lines = (
        Path(raw_csv.write_sample_file(df, str(tmp_path), "my_sample.csv"))
        .read_text()
        .splitlines()
    )
    assert lines[0] == HEADER
    assert sorted(lines[1:]) == [",,,,,,", f"{JULY_START_MS},v,23.5,37.5,,5.0,90.0"]
    assert raw_csv.read_raw_files(spark, f"{tmp_path}/*.csv").isEmpty()
    with pytest.raises(ValueError, match="must contain"):
        raw_csv.write_sample_file(df, str(tmp_path), "excerpt.csv")


def test_folder_sizes_include_hidden_and_empty_entries(spark, tmp_path):
    (tmp_path / "a" / "empty").mkdir(parents=True)
    (tmp_path / "a" / "_SUCCESS").touch()
    (tmp_path / "a" / "part é").write_bytes(bytes(1100))
    (tmp_path / ".hidden").write_bytes(bytes(52))
    expected = [
        ("", 3, 3, 1152, "1.12 KiB"),
        ("/a", 2, 2, 1100, "1.07 KiB"),
        ("/a/empty", 1, 0, 0, "0 B"),
    ]
    sizes = compute_folder_sizes(list_tree(spark, f"{tmp_path}/"))
    assert_rows_equal(sizes, [(f"{tmp_path}{path}", *rest) for path, *rest in expected])


def _session_stub(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={scratch.CHECKPOINT_SETTING: checkpoint_dir}, sparkContext=context
    )


def test_scratch_root_requires_shared_storage_on_cluster():
    assert (
        scratch.shared_root(_session_stub("yarn", "hdfs:///checkpoints"))
        == "hdfs:///checkpoints"
    )
    assert scratch.shared_root(_session_stub("local[2]", None)).startswith("file:")
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.shared_root(_session_stub("yarn", None))


def test_working_table_keeps_only_latest_version(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_root", lambda _: str(tmp_path))
    table = scratch.WorkingTable("steps")
    df = spark.range(3)
    for _ in range(3):
        df, _ = table.replace(df.selectExpr("id * 2 AS id"))
        assert len(list(tmp_path.iterdir())) == 1
    assert_rows_equal(df, [(0,), (8,), (16,)])
    table.close()
    assert not list(tmp_path.iterdir())
