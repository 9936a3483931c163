"""Read benchmark run JSON files stored under `<runs_dir>/<mode>/<run_timestamp>`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, from_json, inline, lit

from wakeline.functions.paths import base_name, parent, unescaped

RUN_MODES = ("standalone", "cluster")

_SIZE_SCHEMA = (
    "struct<path: string, content_size_bytes: bigint, content_size_human: string>"
)
# Read schema for each file name. All fields are optional.
DOCUMENT_SCHEMAS = {
    "summary.json": (
        "iterations_total bigint, iterations_ok bigint, iterations_failed bigint, durations_seconds_ok array<double>, "
        "duration_avg_seconds_ok double, duration_min_seconds_ok double, duration_max_seconds_ok double"
    ),
    "meta.json": (
        "benchmark_name string, benchmark_program string, benchmark_command_shell string, master string, "
        f"repeats bigint, data_sizes struct<raw: {_SIZE_SCHEMA}, processed: {_SIZE_SCHEMA}>"
    ),
    "results.json": (
        "results array<struct<iteration: bigint, started_at_utc: string, duration_seconds: double, "
        "return_code: bigint, timed_out: boolean, stdout_file: string, stderr_file: string>>"
    ),
}
_STRICT_JSON = {"allowSingleQuotes": "false"}


def read_run_files(spark: SparkSession, location: str) -> DataFrame:
    """Read the `path` and `content` of run files from a directory tree or a `.parquet` archive with those columns."""
    if location.rstrip("/").endswith(".parquet"):
        return spark.read.schema("path string, content string").parquet(location)
    file_glob = "{" + ",".join(DOCUMENT_SCHEMAS) + "}"
    files_df = spark.read.text(
        location, wholetext=True, recursiveFileLookup=True, pathGlobFilter=file_glob
    )
    return files_df.select(
        unescaped(col("_metadata.file_path")).alias("path"),
        col("value").alias("content"),
    )


def _is_one_json_object(text: Column) -> Column:
    """Check that the text is exactly one JSON object.

    Spark's parser stops after the first value, so the text is wrapped in an array with a sentinel to detect trailing
    content.
    """
    items = from_json(
        concat(lit("["), text, lit(',"end"]')), "array<string>", _STRICT_JSON
    )
    return text.rlike(r"\A\s*\{") & (F.slice(items, 2, 2) == array(lit("end")))


def parse_run_documents(files_df: DataFrame, file_name: str) -> DataFrame:
    """Parse each valid JSON file named `file_name`, adding `run_dir`, `mode` and `run_timestamp` from its path.

    Files outside a mode directory and partially written files are skipped.
    """
    run_dir = parent(col("path"))
    mode = base_name(parent(run_dir))
    is_valid = (
        col("path").endswith(f"/{file_name}")
        & mode.isin(*RUN_MODES)
        & _is_one_json_object(col("content"))
    )
    return files_df.filter(is_valid).select(
        run_dir.alias("run_dir"),
        mode.alias("mode"),
        base_name(run_dir).alias("run_timestamp"),
        inline(array(from_json("content", DOCUMENT_SCHEMAS[file_name], _STRICT_JSON))),
    )
