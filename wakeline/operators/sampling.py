"""Deterministic uniform sampling, independent of input order and partitioning.

Each row gets a sampling key (the `ticket` column): a hash of its values, its index among its duplicates and the seed.
The rows with the smallest keys form the sample.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, isnull, lit, sequence, xxhash64

from wakeline.operators import floods
from wakeline.operators.joins import materialize_lookup_table
from wakeline.sources.scratch import materialize_and_measure


def _sample_by_hash(df: DataFrame, seed: int, fraction: float) -> DataFrame:
    """Return the rows whose sampling key (`ticket`, from 0 to 1) is at most `fraction`.

    Duplicates are counted and numbered in the same task. Only hot keys are split into ranges and redistributed.
    """
    counts = df.groupBy(*df.columns).count()
    is_hot_key = col("count") > floods.COPIES_PER_LOT
    regular_ranges = counts.filter(~is_hot_key).withColumns(
        {"first_copy": lit(1), "last_copy": col("count")}
    )
    return (
        regular_ranges.unionByName(
            floods.distribute_copy_ranges(
                counts.filter(is_hot_key), lit(1), col("count")
            )
        )
        .withColumn("copy", explode(sequence("first_copy", "last_copy")))
        .select(
            *df.columns,
            (xxhash64(lit(seed), "fingerprint", "copy") / 2.0**64 + 0.5).alias("ticket")
        )
        .filter(col("ticket") <= fraction)
    )


def uniform_sample(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample exactly `size` rows, or all if there are fewer. Every row, including each duplicate, is equally likely.

    Only an eight-byte fingerprint per row is shuffled to find candidates, and full rows are fetched only for those.
    In the unlikely case that there are too few, sampling is retried with double the fraction.
    """
    hash_inputs = [expr for name in df.columns for expr in (isnull(name), col(name))]
    hashed = df.withColumn("fingerprint", xxhash64(*hash_inputs))
    fraction = (2 * size + 100) / max(df.count(), 1)
    while True:
        candidate_hashes = _sample_by_hash(
            hashed.select("fingerprint"), seed, fraction
        ).select("fingerprint")
        candidates = hashed.join(
            materialize_lookup_table(candidate_hashes, "tickets"),
            "fingerprint",
            "left_semi",
        )
        selected = (
            _sample_by_hash(candidates, seed, fraction)
            .orderBy("ticket", *df.columns)
            .limit(size)
        )
        sample, metrics = materialize_and_measure(
            selected.select(*df.columns), "draw", rows=count("*")
        )
        if metrics["rows"] == size or fraction >= 1:
            return sample
        fraction *= 2
