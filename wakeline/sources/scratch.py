"""Materialize and cache intermediate results in ways that tolerate executor loss."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wakeline.session import session_settings
from wakeline.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to the system temp directory in local mode only."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def _new_folder(spark: SparkSession, purpose: str) -> filesystem.TemporaryFolder:
    return filesystem.TemporaryFolder(spark, shared_root(spark), f"wakeline-{purpose}")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty temporary directory in shared storage for the lifetime of the application."""
    return _new_folder(spark, purpose).path


def work_folder(spark: SparkSession, purpose: str) -> AbstractContextManager[str]:
    """Create an empty temporary directory in shared storage for the duration of a `with` block."""
    return filesystem.staging_folder(spark, shared_root(spark), f"wakeline-{purpose}")


def _write_and_reload(
    frame: DataFrame, folder: str, aggregates: Mapping[str, Column]
) -> tuple[DataFrame, dict]:
    observation = Observation()
    if aggregates:
        frame = frame.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        )
    frame.write.parquet(f"{folder}/table")
    reloaded_df = frame.sparkSession.read.schema(frame.schema).parquet(
        f"{folder}/table"
    )
    return reloaded_df, observation.get if aggregates else {}


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates the lineage, lets several plans reuse the result and gives the optimizer accurate size statistics.
    """
    return materialize_and_measure(frame, purpose)[0]


def materialize_and_measure(
    frame: DataFrame, purpose: str, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and compute aggregate metrics in the same pass."""
    return _write_and_reload(
        frame, scratch_folder(frame.sparkSession, purpose), aggregates
    )


class WorkingTable:
    """A scratch table that is rewritten on each iteration. Only the latest version is retained."""

    def __init__(self, purpose: str):
        self._purpose = purpose
        self._folder: filesystem.TemporaryFolder | None = None

    def replace(self, frame: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict]:
        """Materialize a new version with its metrics, then delete the previous one, which `frame` may depend on."""
        folder = _new_folder(frame.sparkSession, self._purpose)
        df_and_metrics = _write_and_reload(frame, folder.path, aggregates)
        self.close()
        self._folder = folder
        return df_and_metrics

    def close(self) -> None:
        """Delete the current version, invalidating any DataFrames that read from it."""
        if self._folder:
            self._folder.remove()
            self._folder = None


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame to memory and disk within a `with` block. Lost partitions are recomputed from lineage."""
    # Let AQE coalesce the cached plan's shuffle partitions, or a small DataFrame would produce hundreds of tiny files.
    with session_settings(
        frame.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def computed_once(frame: DataFrame) -> Iterator[DataFrame]:
    """Like `cached`, but eager, so that concurrent jobs do not each compute the DataFrame."""
    with cached(frame):
        frame.count()
        yield frame
