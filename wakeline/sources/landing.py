"""Write a table of delivered lines as text files in the raw folder.

Spark's writers generate their own file names, but delivered files must keep their original names. Spark therefore sorts
and writes bounded chunks of each file in parallel, and a final step concatenates each file's chunks as raw bytes. That
step writes to a temporary path and then moves the file into place, so task retries and failures are safe.
"""

import shutil
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, min_by, octet_length, sha2

from wakeline.functions.raw_layout import HEADER, is_data_file
from wakeline.session import register_pickle_by_value
from wakeline.sources import filesystem
from wakeline.sources.listing import list_files
from wakeline.sources.scratch import materialize
from wakeline.sources.task_files import open_location

register_pickle_by_value(__name__)

LINES_PER_CHUNK = 2_000_000
_BYTES_PER_MERGE_TASK = 256 * 1024 * 1024
_COPY_BUFFER_BYTES = 1024 * 1024


def _file_key() -> Column:
    """Hash the file name into a key that is safe to use as a partition folder name."""
    return sha2("source_file", 256).alias("file_key")


def _write_chunks(lines: DataFrame, folder: str, lines_per_piece: int) -> None:
    (
        lines.select(
            _file_key(),
            floor(col("line_no") / lines_per_piece).alias("piece"),
            "line_no",
            "line",
        )
        .repartition("file_key", "piece")
        .sortWithinPartitions("file_key", "piece", "line_no")
        .drop("line_no")
        .write.partitionBy("file_key", "piece")
        .text(folder, compression="none", lineSep="\n")
    )


def _list_sorted_chunks(arrow_fs: fs.FileSystem, folder: str) -> list[str]:
    entries = arrow_fs.get_file_info(fs.FileSelector(folder, recursive=True))
    part_files = [
        entry.path for entry in entries if entry.base_name.startswith("part-")
    ]
    return sorted(
        part_files,
        key=lambda path: (int(path.split("/")[-2].removeprefix("piece=")), path),
    )


def _merge_chunks(
    staging: str, raw_dir: str, files: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    (arrow_fs, staging_path), (_, raw_path) = open_location(staging), open_location(
        raw_dir
    )
    for batch in files:
        for name, key in zip(
            batch["source_file"].to_pylist(), batch["file_key"].to_pylist()
        ):
            if "/" in name or name in ("", ".", ".."):
                raise ValueError(f"Not a bare file name: {name!r}")
            temp_path = f"{staging_path}/{uuid.uuid4().hex}.draft"
            with arrow_fs.open_output_stream(
                temp_path, compression=None
            ) as output_stream:
                for path in _list_sorted_chunks(
                    arrow_fs, f"{staging_path}/pieces/file_key={key}"
                ):
                    with arrow_fs.open_input_stream(
                        path, compression=None
                    ) as chunk_stream:
                        shutil.copyfileobj(
                            chunk_stream, output_stream, _COPY_BUFFER_BYTES
                        )
            arrow_fs.move(temp_path, f"{raw_path}/{name}")
        yield batch


def land_files(
    lines: DataFrame, raw_dir: str, lines_per_piece: int = LINES_PER_CHUNK
) -> DataFrame:
    """Write a table of numbered lines as one UTF-8 file per `source_file`, overwriting files of the same name.

    Returns a manifest with one row per file: `line_count`, `size_bytes` (computed from the input lines), `has_header`
    and whether the file is `selected` for preprocessing.
    """
    spark = lines.sparkSession
    raw_dir = filesystem.qualify_path(spark, raw_dir)
    file_stats_df = lines.groupBy("source_file").agg(
        count("*").alias("line_count"),
        F.sum(octet_length("line") + 1).alias("size_bytes"),
        min_by(col("line") == HEADER, "line_no").alias("has_header"),
        _file_key(),
    )
    with filesystem.staging_folder(spark, raw_dir) as staging:
        _write_chunks(lines, f"{staging}/pieces", lines_per_piece)
        # The file list is tiny regardless of data volume, so without a repartition one task would merge every file.
        num_partitions = (
            filesystem.size_bytes(spark, staging) // _BYTES_PER_MERGE_TASK + 1
        )
        landed_df = file_stats_df.repartition(num_partitions, "file_key").mapInArrow(
            partial(_merge_chunks, staging, raw_dir), file_stats_df.schema
        )
        manifest = materialize(landed_df.drop("file_key"), "manifest")
    return manifest.withColumn("selected", is_data_file(col("source_file")))


def verify_landing(manifest: DataFrame, raw_dir: str) -> None:
    """Raise `OSError` if any file in the manifest is missing from `raw_dir` or has the wrong size."""
    actual_files_df = list_files(manifest.sparkSession, raw_dir).withColumnRenamed(
        "name", "source_file"
    )
    mismatches = manifest.join(
        actual_files_df, ["source_file", "size_bytes"], "left_anti"
    ).take(5)
    if mismatches:
        names = ", ".join(sorted(row.source_file for row in mismatches))
        raise OSError(
            f"Files are missing from {raw_dir} or have the wrong size, among them: {names}"
        )
