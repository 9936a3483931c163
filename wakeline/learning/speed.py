"""Impute missing speeds and detect speed anomalies against per-cell baselines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    stddev_pop,
    when,
)

from wakeline.functions.geo import (
    KMH_PER_KNOT,
    MAX_KMH,
    cell_columns,
    implied_kmh,
    current_fix,
)
from wakeline.learning.least_squares import LinearModel
from wakeline.operators import tracks
from wakeline.operators.joins import materialize_lookup_table
from wakeline.sources.scratch import materialize

_MAX_KNOTS = MAX_KMH / KMH_PER_KNOT
# Weights, in order: slower of two legs, faster of two legs, single valid leg, no-valid-leg indicator.
MEAN_OF_LEGS = LinearModel((0.5, 0.5, 1.0, 0.0))
# A reported speed with a much larger residual than this is probably corrupt.
_TYPICAL_ERROR_KNOTS = 3.0
_NORM_CELLS_PER_DEGREE = 100


def with_leg_speeds(points: DataFrame) -> DataFrame:
    """Return each fix's reported `speed` and the speeds in knots implied by its incoming and outgoing legs."""
    return tracks.with_neighbours(points).select(
        "vessel_id",
        "timestamp",
        "speed",
        (implied_kmh(col("previous"), current_fix()) / KMH_PER_KNOT)
        .cast("float")
        .alias("knots_in"),
        (implied_kmh(current_fix(), col("next")) / KMH_PER_KNOT)
        .cast("float")
        .alias("knots_out"),
    )


def _leg_features() -> list[Column]:
    speeds = [
        when(col(name) <= _MAX_KNOTS, col(name).cast("double"))
        for name in ("knots_in", "knots_out")
    ]
    has_both = speeds[0].isNotNull() & speeds[1].isNotNull()
    first_valid = coalesce(*speeds)
    cases = [
        when(has_both, least(*speeds)),
        when(has_both, greatest(*speeds)),
        when(~has_both, first_valid),
    ]
    return [
        *[coalesce(case, lit(0.0)) for case in cases],
        first_valid.isNull().cast("double"),
    ]


def fit(legs: DataFrame) -> LinearModel:
    """Fit a model on the `with_leg_speeds` rows that have a speed. The input is scanned multiple times."""
    return MEAN_OF_LEGS.refit_robustly(
        legs.filter(isnotnull("speed")),
        _leg_features(),
        col("speed"),
        _TYPICAL_ERROR_KNOTS,
    )


def estimate(model: LinearModel, legs: DataFrame) -> DataFrame:
    """Return the reported `speed` and the geometry-only `estimated_speed` for each `with_leg_speeds` row."""
    knots = greatest(model.predict(_leg_features()), lit(0.0))
    return legs.select(
        "vessel_id", "timestamp", "speed", knots.alias("estimated_speed")
    )


def estimate_speeds(points: DataFrame, cutoff_ts: int) -> DataFrame:
    """Train on fixes before the cutoff, then predict for fixes that have no speed or are at or after the cutoff."""
    legs = materialize(with_leg_speeds(points), "legs")
    is_history = col("timestamp") < cutoff_ts
    return estimate(
        fit(legs.filter(is_history)), legs.filter(isnull("speed") | ~is_history)
    )


def speed_norms(
    fixes: DataFrame, min_fixes: int = 30, min_stddev: float = 0.5
) -> DataFrame:
    """Compute the mean (`usual_speed`) and standard deviation (`usual_spread`) per grid cell with enough fixes."""
    return (
        fixes.withColumns(cell_columns(_NORM_CELLS_PER_DEGREE))
        .groupBy("cell_x", "cell_y")
        .agg(
            count("speed").alias("fixes"),
            avg("speed").alias("usual_speed"),
            greatest(stddev_pop("speed"), lit(min_stddev)).alias("usual_spread"),
        )
        .filter(col("fixes") >= min_fixes)
        .drop("fixes")
    )


def flag_anomalies(
    fixes: DataFrame, baselines: DataFrame, max_z_score: float = 3.0
) -> DataFrame:
    """Return fixes that have a speed, with their cell's baseline and an `anomalous` flag (false if no baseline)."""
    is_outlier = F.abs(col("speed") - col("usual_speed")) > max_z_score * col(
        "usual_spread"
    )
    return (
        fixes.filter(isnotnull("speed"))
        .withColumns(cell_columns(_NORM_CELLS_PER_DEGREE))
        .join(
            materialize_lookup_table(baselines, "speed-norms"),
            ["cell_x", "cell_y"],
            "left",
        )
        .withColumn("anomalous", is_outlier.eqNullSafe(True))
        .select(
            "vessel_id",
            "timestamp",
            "speed",
            "usual_speed",
            "usual_spread",
            "anomalous",
        )
    )
