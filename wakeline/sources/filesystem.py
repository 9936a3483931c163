"""File and folder utilities built on the Hadoop FileSystem API, using Spark's Hadoop configuration."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves identically on every executor."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def list_matching_entries(
    spark: SparkSession, pattern: str, name_glob: str = "*"
) -> list[str]:
    """List the files matching a glob pattern and the children of matching folders, filtered by `name_glob`.

    Unlike `glob`, this supports entry names that contain a colon.
    """
    hadoop, entries = spark._jvm.org.apache.hadoop.fs, []
    for expanded_pattern in hadoop.GlobExpander.expand(qualify_path(spark, pattern)):
        fs, hadoop_path = _resolve_hadoop_path(spark, expanded_pattern)
        if folders := hadoop.FileUtil.stat2Paths(
            fs.globStatus(hadoop_path.getParent() or hadoop_path)
        ):
            matches = fs.listStatus(
                folders, hadoop.GlobFilter(hadoop_path.getName() or "*")
            )
            entries += fs.listStatus(
                hadoop.FileUtil.stat2Paths(matches), hadoop.GlobFilter(name_glob)
            )
    return [status.getPath().toString() for status in entries]


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under a path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Cannot create folder {path}")


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small UTF-8 file, such as a marker or a heading, overwriting any existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder, raising `FileExistsError` if the target already exists."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"Cannot move {source}: {target} already exists")
    if not fs.rename(source_path, target_path):
        raise OSError(f"Cannot move {source} to {target}")


class TemporaryFolder:
    """A uniquely named folder under `parent`, deleted by `remove` or on application exit. `parent` is left in place."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        make_folder(spark, self.path)
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


@contextmanager
def staging_folder(
    spark: SparkSession, parent: str, prefix: str = "_staging"
) -> Iterator[str]:
    """Yield a temporary folder under `parent` and delete it on exit. The default prefix hides it from Spark readers."""
    folder = TemporaryFolder(spark, parent, prefix)
    try:
        yield folder.path
    finally:
        folder.remove()
