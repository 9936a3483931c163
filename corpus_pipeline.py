"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLE_FOLDER OUTPUT_FOLDER

The table folder holds `documents.parquet` and `benchmark.parquet`. Each stage is written as Parquet and read back, so
losing an executor only requires recomputing part of the current stage.

Stages run with `BUFFER_SETTINGS`, except for keys already set on the session. `run` unsets them afterwards. A stage
called directly leaves them on the session, because its result is evaluated lazily, after it has returned.
"""

import argparse
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from wakeline.llm.decontamination import drop_contaminated, split_questions_and_answers
from wakeline.llm.language_id import filter_by_language, train_language_automata
from wakeline.llm.packing import pack_pieces, tokenize_pieces
from wakeline.llm.secret_scan import redact_secrets
from wakeline.llm.simhash import drop_near_duplicates
from wakeline.session import build_session, session_settings
from wakeline.sources.scratch import WorkingTable
from wakeline.sources.tables import load_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Spark's defaults suit short rows. With whole documents, each of these buffers takes tens of megabytes per task:
# Arrow batches are held off-heap and again in Python, and Parquet buffers are arrays large enough to grow the heap.
BUFFER_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(3 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "parquet.page.size": str(128 << 10),
    "parquet.page.size.row.check.min": "10",
    "parquet.block.size": str(32 << 20),
}


def _get_missing_buffer_settings(spark: SparkSession) -> dict[str, str]:
    return {
        key: value
        for key, value in BUFFER_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }


def _apply_buffer_limits(spark: SparkSession) -> None:
    for key, value in _get_missing_buffer_settings(spark).items():
        spark.conf.set(key, value)


def _with_buffer_limits(stage: Stage) -> Stage:
    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        _apply_buffer_limits(spark)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_buffer_limits
def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train on the labelled languages, then drop documents with no letters or no confident language match."""
    return filter_by_language(docs, train_language_automata(docs))


@_with_buffer_limits
def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (four-word shingles, Hamming distance <= 4), keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


@_with_buffer_limits
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_contaminated(
        docs, split_questions_and_answers(load_table(spark, sf_dir, "benchmark"))
    )


@_with_buffer_limits
def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder, without dropping any documents."""
    return redact_secrets(docs)


@_with_buffer_limits
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a 2,048-token sequence."""
    return pack_pieces(tokenize_pieces(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Each stage's table is dropped once the next is written."""
    docs = load_table(spark, sf_dir, "documents")
    working_table = WorkingTable("corpus")
    with session_settings(spark, _get_missing_buffer_settings(spark)):
        for _, stage in STAGES:
            docs, _ = working_table.replace(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    session = build_session("corpus-pipeline")
    _apply_buffer_limits(session)
    run(session, arguments.tables).write.parquet(arguments.output)
