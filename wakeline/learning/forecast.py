"""Forecast a vessel's position 10 to 15 minutes ahead.

The model is dead reckoning with learned weights: a linear combination of the displacements implied by the reported
velocity and by the velocity observed since the previous fix.
"""

from contextlib import closing

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lag,
    last,
    lit,
    try_add,
    when,
)

from wakeline.functions.clock import HOUR_MS, MINUTE_MS, elapsed_ms
from wakeline.functions.geo import moved, offset_km, current_fix
from wakeline.learning.least_squares import LinearModel
from wakeline.learning.motion import (
    coalesce_velocity,
    reported_velocity,
    tracked_velocity,
)
from wakeline.operators import tracks
from wakeline.sources.scratch import WorkingTable

MIN_HORIZON_MS = 10 * MINUTE_MS
MAX_HORIZON_MS = 15 * MINUTE_MS
DEAD_RECKONING = LinearModel((1.0, 0.0))
# Residuals much larger than this are outliers (turns or bad positions) and must not dominate the fit.
_TYPICAL_ERROR_KM = 0.3
_AXES = ("east", "north")


def with_targets(points: DataFrame) -> DataFrame:
    """Label each fix with a `target`, the vessel's first fix 10 to 15 minutes later, and drop fixes without one.

    This is a forward as-of join: each fix emits a probe row ten minutes ahead, which takes the last fix seen in a
    descending window over the slice. The cost is a sort, regardless of how many fixes fall within the horizon.
    """
    fix, is_probe = current_fix(), col("asks")
    desc_window = Window.partitionBy(*tracks.SLICE_KEYS).orderBy(
        desc("at_ts"), is_probe
    )
    return (
        tracks.partition_into_slices(points, tracks.MAX_SILENCE_MS, MAX_HORIZON_MS)
        .withColumn("previous", lag(fix).over(tracks.slice_window()))
        .withColumn("asks", explode(lit([False, True])))
        .withColumn(
            "at_ts", try_add("timestamp", when(is_probe, MIN_HORIZON_MS).otherwise(0))
        )
        .withColumn(
            "target",
            last(when(~is_probe, fix), ignorenulls=True).over(
                tracks.cumulative_window(desc_window)
            ),
        )
        .withColumn("horizon_ms", elapsed_ms(col("timestamp"), col("target.timestamp")))
        .filter(
            is_probe
            & tracks.in_own_slice()
            & col("horizon_ms").between(MIN_HORIZON_MS, MAX_HORIZON_MS)
        )
        .withColumns({"reported": reported_velocity(), "tracked": tracked_velocity()})
    )


def _displacement_features_km(axis: str) -> list[Column]:
    reported = col("reported")
    tracked = col("tracked")
    hours = col("horizon_ms") / HOUR_MS
    return [
        coalesce_velocity(reported, tracked)[axis] * hours,
        coalesce_velocity(tracked, reported)[axis] * hours,
    ]


def fit(points: DataFrame) -> LinearModel:
    """Train on track points with `speed` and `course`. East and north are separate examples with shared weights."""
    actual_km = dict(zip(_AXES, offset_km(current_fix(), col("target"))))
    axis_examples = [
        array(*_displacement_features_km(axis), actual_km[axis]) for axis in _AXES
    ]
    displacements = with_targets(points).select(
        explode(array(*axis_examples)).alias("km")
    )
    with closing(WorkingTable("forecast-examples")) as table:
        examples, _ = table.replace(
            displacements.selectExpr(
                "km[0] AS reckoned", "km[1] AS tracked", "km[2] AS actual"
            )
        )
        features = [col("reckoned"), col("tracked")]
        return DEAD_RECKONING.refit_robustly(
            examples, features, col("actual"), _TYPICAL_ERROR_KM
        )


def forecast(model: LinearModel, examples: DataFrame) -> DataFrame:
    """Predict the position at the target timestamp for each row of `with_targets`."""
    predicted = moved(
        current_fix(),
        *[model.predict(_displacement_features_km(axis)) for axis in _AXES]
    )
    return examples.select(
        "vessel_id",
        "timestamp",
        col("target.timestamp").alias("target_ts"),
        predicted["lon"].alias("predicted_lon"),
        predicted["lat"].alias("predicted_lat"),
    )


def backtest(points: DataFrame, cutoff_ts: int) -> DataFrame:
    """Train on points before the cutoff and forecast from fixes at or after it."""
    ts = col("timestamp")
    holdout = with_targets(
        points.filter(ts >= cutoff_ts - tracks.MAX_SILENCE_MS)
    ).filter(ts >= cutoff_ts)
    return forecast(fit(points.filter(ts < cutoff_ts)), holdout)
