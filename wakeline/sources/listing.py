"""List the contents of a folder tree as a DataFrame.

Spark's file sources skip empty folders, empty files and names that start with `_` or `.`. A size snapshot must include
all of these, so executors list the folders directly in a breadth-first traversal.
"""

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count_if, lit, substr

from wakeline.session import register_pickle_by_value
from wakeline.sources import filesystem
from wakeline.sources.scratch import materialize_and_measure
from wakeline.sources.task_files import open_location

register_pickle_by_value(__name__)


def _list_children(
    root: str, folders: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    arrow_fs, root_path = open_location(root)
    schema = pa.schema(
        {"path": pa.string(), "is_dir": pa.bool_(), "size_bytes": pa.int64()}
    )
    for batch in folders:
        for folder in batch["path"].to_pylist():
            children = arrow_fs.get_file_info(fs.FileSelector(root_path + folder))
            columns = {
                "path": [f"{folder}/{child.base_name}" for child in children],
                "is_dir": [child.type == fs.FileType.Directory for child in children],
                "size_bytes": [
                    child.size if child.is_file else 0 for child in children
                ],
            }
            yield pa.RecordBatch.from_pydict(columns, schema)


def _create_root_entry(spark: SparkSession) -> DataFrame:
    return spark.sql("SELECT '' AS path, true AS is_dir, 0L AS size_bytes")


def _expand_folders(folders: DataFrame, root: str) -> DataFrame:
    list_children = partial(
        _list_children, filesystem.qualify_path(folders.sparkSession, root)
    )
    return folders.mapInArrow(
        list_children, "path string, is_dir boolean, size_bytes bigint"
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `name` and `size_bytes` of each file directly inside a folder."""
    files_df = _expand_folders(_create_root_entry(spark), folder).filter(~col("is_dir"))
    return files_df.select(substr("path", lit(2)).alias("name"), "size_bytes")


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """Return the `path`, `is_dir` and `size_bytes` of `root` and all of its descendants."""
    level_dfs = [_create_root_entry(spark)]
    folder_count = 1
    while folder_count:
        num_partitions = min(folder_count, spark.sparkContext.defaultParallelism)
        children_df = _expand_folders(
            level_dfs[-1].filter("is_dir").repartition(num_partitions, "path"), root
        )
        level_df, metrics = materialize_and_measure(
            children_df, "listing", folders=count_if("is_dir")
        )
        level_dfs.append(level_df)
        folder_count = metrics["folders"]
    return reduce(DataFrame.union, level_dfs).withColumn(
        "path", concat(lit(root.rstrip("/")), "path")
    )
