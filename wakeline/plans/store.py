"""Plans for incremental loads into the position store. Each plan that writes uses its own scratch copy."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.jobs.store import PositionStore
from wakeline.operators.classify import repair_reports
from wakeline.operators.merge import reconcile
from wakeline.sources.scratch import scratch_folder
from wakeline.sources.tables import load_reports, load_table


def _create_scratch_store(spark: SparkSession, data_dir: str) -> PositionStore:
    stored_positions = load_table(spark, data_dir, "stored_positions")
    return PositionStore.create(
        stored_positions, f"{scratch_folder(spark, 'store')}/positions"
    )


def append_new_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the clean reports that are not already stored, and return the updated table."""
    store = _create_scratch_store(spark, data_dir)
    store.append_new(load_reports(spark, data_dir))
    return store.read()


def replace_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the provisional January and February 2018 partitions with final data, and return the table."""
    store = _create_scratch_store(spark, data_dir)
    store.replace_months(load_reports(spark, data_dir), [(2018, 1), (2018, 2)])
    return store.read()


def upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming reports on (vessel_id, timestamp) and return the merge outcome for each key."""
    return _create_scratch_store(spark, data_dir).upsert(
        load_reports(spark, data_dir), all_months=True
    )


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the store, compact its small files and return statistics for each monthly partition."""
    return _create_scratch_store(spark, data_dir).compact()


def reconcile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile incoming clean records with stored records by month, without modifying the store."""
    return reconcile(
        repair_reports(load_reports(spark, data_dir)),
        load_table(spark, data_dir, "stored_positions"),
    )
