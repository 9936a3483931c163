"""Workaround for raw files whose names Spark does not support.

Spark's readers skip names that start with `_` or `.` and fail on names that contain a colon. These files are copied to
a readable path that encodes the original path, which preserves each row's lineage.
"""

import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit, replace, substring_index, when

from wakeline.functions.paths import unescaped
from wakeline.session import register_pickle_by_value
from wakeline.sources import filesystem
from wakeline.sources.task_files import open_location

register_pickle_by_value(__name__)

COPIES_FOLDER = "renamed-by-wakeline"
# Hidden files without a CSV extension are markers, checksums or incomplete uploads rather than data.
_UNSUPPORTED_NAME_GLOB = (
    "{*:*,.csv,[_.]*.csv,[_.]*.csv.{gz,bz2,zst,lz4,snappy,deflate}}"
)
_ESCAPES = str.maketrans({character: f"%{ord(character):02X}" for character in "%:="})


def find_unsupported_files(spark: SparkSession, patterns: Sequence[str]) -> list[str]:
    """List data files with unsupported names that match the glob patterns or are directly inside a matching folder."""
    candidates = [
        path
        for pattern in patterns
        for path in filesystem.list_matching_entries(
            spark, pattern, _UNSUPPORTED_NAME_GLOB
        )
    ]
    return [path for path in candidates if filesystem.is_file(spark, path)]


def original_path(path: Column) -> Column:
    """Decode the original path from the path of a readable copy. Other paths are returned unchanged."""
    encoded_path = substring_index(path, f"/{COPIES_FOLDER}/@", -1)
    is_copy = path.contains("@") & (encoded_path != path)
    return when(
        is_copy, unescaped(replace(encoded_path, lit("/@"), lit("/")))
    ).otherwise(path)


def _copy_missing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for source, target in zip(
            batch["source"].to_pylist(), batch["target"].to_pylist()
        ):
            (source_fs, source_path), (target_fs, target_path) = open_location(
                source
            ), open_location(target)
            if not target_fs.get_file_info(target_path).is_file:
                folder = target_path.rpartition("/")[0]
                temp_path = f"{folder}/_{uuid.uuid4().hex}.draft"
                target_fs.create_dir(folder)
                fs.copy_files(
                    source_path,
                    temp_path,
                    source_filesystem=source_fs,
                    destination_filesystem=target_fs,
                )
                target_fs.move(temp_path, target_path)
        yield batch


def make_readable_copies(
    spark: SparkSession, files: Sequence[str], folder: str, exclude: str
) -> list[str]:
    """Copy files not matching `exclude` into `folder` on the executors and return the new paths. Existing copies are reused."""
    root = f"{filesystem.qualify_path(spark, folder)}/{COPIES_FOLDER}"
    targets = [
        f"{root}/@{path.translate(_ESCAPES).replace('/', '/@')}" for path in files
    ]
    copies_df = spark.createDataFrame(pa.table({"source": files, "target": targets}))
    if exclude:
        copies_df = copies_df.filter(~col("source").rlike(exclude))
    return [
        row.target
        for row in copies_df.mapInArrow(_copy_missing, copies_df.schema).collect()
    ]
