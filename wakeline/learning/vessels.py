"""Classify and cluster vessels by their movement patterns."""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    desc,
    get,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from wakeline.functions.clock import utc_hour
from wakeline.functions.geo import KMH_PER_KNOT, MAX_KMH, clamp
from wakeline.functions.quality import FAST_KNOTS, SLOW_KNOTS
from wakeline.operators.registry import get_declared_types
from wakeline.sources.scratch import materialize, materialize_and_measure

SEED = 42
# Bin edges, in knots, for the per-vessel speed histogram features.
_SPEED_BANDS = (SLOW_KNOTS, 3, 5, 7, 9, 11, 13, 15, 18, 22, 28, MAX_KMH / KMH_PER_KNOT)
# Extra tree depth allowed beyond what is needed for one leaf per ship type.
_SPARE_DEPTH = 4
_VESSELS_PER_TASK = 20_000


def movement_features(reports: DataFrame) -> DataFrame:
    """Build a fixed-length feature array per vessel. Partial aggregation reduces hot keys before the shuffle."""
    speed = col("speed")
    moving_speed = when((speed > _SPEED_BANDS[0]) & (speed <= _SPEED_BANDS[-1]), speed)

    def fraction_where(condition: Column) -> Column:
        return avg(condition.cast("double"))

    features = [
        fraction_where(speed.between(0, SLOW_KNOTS)),
        *[
            fraction_where((moving_speed > low) & (moving_speed <= high))
            for low, high in pairwise(_SPEED_BANDS)
        ],
        avg(moving_speed),
        stddev_pop(moving_speed),
        F.max(moving_speed),
        try_divide(
            F.sum(moving_speed * moving_speed * moving_speed),
            F.sum(moving_speed * moving_speed),
        ),
        fraction_where(col("heading").between(0, 360).eqNullSafe(True)),
        fraction_where(utc_hour(col("timestamp")).between(6, 17)),
    ]
    return reports.groupBy("vessel_id").agg(
        array(*[coalesce(f, lit(-1.0)) for f in features]).alias("features")
    )


@dataclass(frozen=True)
class ShipTypeModel:
    """Ship type classifier holding the class labels and, if there are at least two, a random forest."""

    types: list[str]
    forest: RandomForestClassificationModel | None = None

    @classmethod
    def fit(cls, vessels: DataFrame) -> "ShipTypeModel":
        """Train on `movement_features` rows with a `label`. Every label becomes a class, however rare."""
        label_counts = dict(
            vessels.groupBy("label").count().orderBy(desc("count"), "label").collect()
        )
        types = list(label_counts)
        if len(types) < 2:
            return cls(types)
        # Declare a dummy class: a binary model's training summary references the session, which makes its tasks fail.
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(types) + 1}}
        examples = (
            vessels.withColumn("features", array_to_vector(col("features")))
            .withColumn("class_no", array_position(lit(types), col("label")) - 1.0)
            .withMetadata("class_no", label_metadata)
            # Bootstrap sampling depends on row position, so fix partitioning and order to reproduce it on any cluster.
            .repartition(
                sum(label_counts.values()) // _VESSELS_PER_TASK + 1, "vessel_id"
            )
            .sortWithinPartitions("vessel_id")
        )
        # Entropy favours balanced splits, whereas Gini impurity would split off many small classes one at a time.
        depth = len(types).bit_length() + _SPARE_DEPTH
        forest = RandomForestClassifier(
            labelCol="class_no",
            numTrees=40,
            maxDepth=depth,
            impurity="entropy",
            seed=SEED,
        )
        return cls(types, forest.fit(examples))

    def predict(self, vessels: DataFrame) -> DataFrame:
        """Add `predicted_type` to `movement_features` rows. It is null if the training set was empty."""
        if self.forest is None:
            return vessels.withColumn(
                "predicted_type", lit(next(iter(self.types), None)).cast("string")
            )
        scored = self.forest.transform(
            vessels.withColumn("features", array_to_vector(col("features")))
        )
        predicted = get(lit(self.types), col("prediction").cast("int"))
        return scored.select(*vessels.columns, predicted.alias("predicted_type"))


def classify_ship_types(
    reports: DataFrame, registry: DataFrame, cutoff_ts: int
) -> DataFrame:
    """Predict each vessel's type using only its valid reports.

    A vessel's `label` is the first type it declared. Vessels labelled before the cutoff form the `train` split, those
    labelled at or after it form the `test` split, and the rest are `unlabelled`.
    """
    first_declared = F.min(struct("since_ts", "ship_type")).alias("declared")
    labels = get_declared_types(registry).groupBy("vessel_id").agg(first_declared)
    declared_ts = col("declared.since_ts")
    split = (
        when(declared_ts < cutoff_ts, "train")
        .when(declared_ts >= cutoff_ts, "test")
        .otherwise("unlabelled")
    )
    dataset = movement_features(reports).join(labels, "vessel_id", "left")
    label = col("declared.ship_type").alias("label")
    vessels = materialize(
        dataset.select("vessel_id", split.alias("split"), label, "features"), "vessels"
    )
    return (
        ShipTypeModel.fit(vessels.filter(col("split") == "train"))
        .predict(vessels)
        .drop("features")
    )


def speed_profiles(fixes: DataFrame, min_fixes: int = 20) -> DataFrame:
    """Compute the fractions of slow and fast fixes and the mean speed per vessel with enough non-null speeds."""
    speed = col("speed")
    return (
        fixes.groupBy("vessel_id")
        .agg(
            count(speed).alias("fixes"),
            avg((speed <= SLOW_KNOTS).cast("double")).alias("slow_share"),
            avg((speed >= FAST_KNOTS).cast("double")).alias("fast_share"),
            avg(speed).alias("speed_avg"),
        )
        .filter(col("fixes") >= min_fixes)
        .drop("fixes")
    )


def cluster_by_speed_profile(profiles: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Add a k-means `cluster_id`. Mean speed is scaled to have about the same weight as each fraction feature."""
    vessels, metrics = materialize_and_measure(profiles, "habits", vessels=count("*"))
    if not metrics["vessels"]:
        return vessels.withColumn("cluster_id", lit(0))
    features = array(
        "slow_share", "fast_share", clamp(col("speed_avg") / FAST_KNOTS, 0.0, 1e6)
    )
    dataset = vessels.withColumn("features", array_to_vector(features))
    model = KMeans(
        k=num_clusters, predictionCol="cluster_id", maxIter=40, tol=1e-3, seed=SEED
    ).fit(dataset)
    return model.transform(dataset).drop("features")
