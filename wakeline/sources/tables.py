"""Load input tables from a data directory, where each is stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.schema import INGESTED_SCHEMA, RAW_LINE_SCHEMA
from wakeline.sources import filesystem
from wakeline.sources.partitioned import read_table

# An explicit schema avoids the Spark job that would infer it from a Parquet footer.
_DECLARED_SCHEMAS = {
    "position_reports": INGESTED_SCHEMA,
    "stored_positions": INGESTED_SCHEMA,
    "raw_lines": RAW_LINE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table stored as either a single Parquet file or a directory of part files."""
    reader = (
        spark.read.schema(_DECLARED_SCHEMAS[name])
        if name in _DECLARED_SCHEMAS
        else spark.read
    )
    return reader.parquet(table_path(data_dir, name))


def load_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ingested position reports, or the clean table if `data_dir` is a preprocessing output directory."""
    clean_path = f"{data_dir}/clean"
    if not filesystem.exists(
        spark, table_path(data_dir, "position_reports")
    ) and filesystem.exists(spark, clean_path):
        return read_table(spark, clean_path, INGESTED_SCHEMA)
    return load_table(spark, data_dir, "position_reports")
