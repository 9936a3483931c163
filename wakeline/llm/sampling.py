"""Deterministic sampling and fold assignment for training data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    isnotnull,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from wakeline.operators.joins import materialize_lookup_table

_HASH_RANGE = 1 << 52


def assign_fold(id_col: str, num_folds: int) -> Column:
    """Return the CRC-32 of the id string modulo `num_folds`, so the split is reproducible in any engine."""
    return crc32(col(id_col).cast("string").cast("binary")) % num_folds


def ticket(id_col: str) -> Column:
    """Hash the id to a deterministic pseudorandom number in [0, 1)."""
    return pmod(xxhash64(id_col), lit(_HASH_RANGE)) / _HASH_RANGE


def sample_per_label(
    df: DataFrame, label_col: str, id_col: str, sample_size: int
) -> DataFrame:
    """Return up to `sample_size` rows per label, taking the lowest id hashes. Null labels and ids are excluded.

    Labels are counted first to prefilter the rows, so little more than the sample is shuffled even with skewed labels.
    """
    df = df.filter(isnotnull(label_col) & isnotnull(id_col))
    oversample_size = sample_size + 6 * sample_size**0.5 + 20
    fractions = materialize_lookup_table(
        df.groupBy(label_col).agg((oversample_size / count("*")).alias("drawn_share")),
        "label-shares",
    )
    rank = row_number().over(Window.partitionBy(label_col).orderBy(ticket(id_col)))
    candidates = df.join(fractions, label_col).filter(
        ticket(id_col) < col("drawn_share")
    )
    return (
        candidates.withColumn("drawn_place", rank)
        .filter(col("drawn_place") <= sample_size)
        .select(*df.columns)
    )
