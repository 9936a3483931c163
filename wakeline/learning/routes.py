"""The customary routes of an area, and the trips that stand out from its traffic.

A trip here ends when its vessel lies still or is silent for a quarter of an hour, so a ferry that never stops reporting
still makes one trip per crossing. Both jobs start from *marks*: the fixes at which a trip completes another half
kilometre. Marks describe a trip the same way however often its vessel reports, and there is at most one a minute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    atan2,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    cos,
    count,
    count_distinct,
    degrees,
    desc,
    explode,
    floor,
    format_string,
    greatest,
    inline,
    lit,
    log,
    log1p,
    log2,
    min_by,
    radians,
    sin,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from wakeline.functions import geo
from wakeline.functions.clock import HOUR_MS, MINUTE_MS, elapsed_ms, utc_hour
from wakeline.functions.quality import SLOW_KNOTS
from wakeline.operators import tracks
from wakeline.operators.joins import broadcast_if_small, materialize_lookup_table
from wakeline.operators.ranking import with_rank
from wakeline.sources.scratch import materialize, materialize_and_measure

MAX_PAUSE_MS = 15 * MINUTE_MS
SAMPLE_SPACING_KM = 0.5
# Anything shorter is shifting berth rather than a trip.
MIN_TRIP_KM = 2.0
WAYPOINTS = 9
_MM_PER_KM = 1_000_000
_TRIP_KEYS = ["vessel_id", "start_ts", "end_ts", "length_km"]

_LANE_KEYS = ["cell_x", "cell_y", "sector"]
_LANE_CELLS_PER_DEGREE = 50
_HARBOUR_CELLS_PER_DEGREE = 10
_TIME_BUCKETS_PER_DAY = 6
_MIN_PEERS = 3
_MIN_SPREAD_KNOTS = 1.0


def resample_trips(points: DataFrame) -> DataFrame:
    """The marks of every trip: `along_km`, place, compass `sector` and `knots`, beside the trip's times and length.

    Legs run between the median places of a vessel's minutes, since over shorter times the jitter of positions passes
    for movement. Legs that are impossibly fast or hardly move are not part of any trip. Distances are summed in whole
    millimetres from the start of the trip, so the marks are the same wherever the track was sliced.

    The marks lie in bounded tasks by vessel and `bundle`, which is the same for all marks of a trip.
    """
    previous = col("previous")
    km = col("km")
    mm = col("mm")
    along_mm = col("along_mm")
    sailed = (
        tracks.with_previous(points, MAX_PAUSE_MS, every_ms=MINUTE_MS)
        .withColumn("km", geo.distance_km(previous, geo.current_fix()))
        .withColumn(
            "knots",
            try_divide(km, tracks.since_previous_ms() / HOUR_MS) / geo.KMH_PER_KNOT,
        )
        .filter(col("knots").between(SLOW_KNOTS, geo.MAX_KMH / geo.KMH_PER_KNOT))
        .withColumn(
            "sector", geo.compass_sector(geo.bearing(previous, geo.current_fix()))
        )
        .withColumn("mm", F.round(km * _MM_PER_KM).cast("bigint"))
    )
    legs = tracks.with_partial_run_start(
        tracks.with_slice_neighbours(sailed), MAX_PAUSE_MS
    )
    pieces = tracks.aggregate_partial_runs(
        legs.withColumn(
            "slice_mm", F.sum(mm).over(tracks.cumulative_window(tracks.slice_window()))
        ),
        MAX_PAUSE_MS,
        (),
        F.sum(mm).alias("mm"),
        F.min(col("slice_mm") - mm).alias("slice_mm_at_start"),
        collect_list(struct("slice_mm", "mm", "lon", "lat", "sector", "knots")).alias(
            "legs"
        ),
        sized_by=points,
    )

    trip = Window.partitionBy("vessel_id", "lane", "start_ts")
    mark_mm = SAMPLE_SPACING_KM * _MM_PER_KM
    return (
        pieces.withColumn(
            "offset_mm",
            F.sum(mm).over(trip.orderBy("piece_ts")) - mm - col("slice_mm_at_start"),
        )
        .withColumns(
            {
                "end_ts": F.max("end_ts").over(trip),
                "length_km": F.sum(mm).over(trip) / _MM_PER_KM,
            }
        )
        .filter(col("length_km") >= MIN_TRIP_KM)
        .select(*_TRIP_KEYS, col("lane").alias("bundle"), "offset_mm", inline("legs"))
        .withColumn("along_mm", col("offset_mm") + col("slice_mm"))
        .filter(ceil(along_mm / mark_mm) > ceil((along_mm - mm) / mark_mm))
        .select(
            *_TRIP_KEYS,
            (along_mm / _MM_PER_KM).alias("along_km"),
            "lon",
            "lat",
            "sector",
            "knots",
            "bundle",
        )
    )


def _aggregate_by_trip(
    marks: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate marks by trip and `keys`. Naming their `bundle` too lets that happen in the tasks where they lie."""
    bundle = ["bundle"] if "bundle" in marks.columns else []
    return marks.groupBy(*_TRIP_KEYS, *keys, *bundle).agg(*aggregates).drop(*bundle)


def trip_shapes(marks: DataFrame) -> DataFrame:
    """Each trip as a `line` of waypoints at equal shares of its length."""

    def waypoint(number: int) -> Column:
        miss_km = F.abs(col("along_km") - col("length_km") * (number / (WAYPOINTS - 1)))
        return geo.place(min_by("lon", miss_km), min_by("lat", miss_km))

    return _aggregate_by_trip(
        marks, (), array(*map(waypoint, range(WAYPOINTS))).alias("line")
    )


def _mean_polyline() -> Column:
    def mean_waypoint(number: int) -> Column:
        lon = radians(col("line")[number]["lon"])
        lat = col("line")[number]["lat"]
        return geo.place(degrees(atan2(F.sum(sin(lon)), F.sum(cos(lon)))), avg(lat))

    return array(*map(mean_waypoint, range(WAYPOINTS))).alias("line")


def _mean_waypoint_distance_km(line: str, other: Column) -> Column:
    return (
        aggregate(
            zip_with(line, other, geo.distance_km), lit(0.0), lambda km, more: km + more
        )
        / WAYPOINTS
    )


def _most_frequent_seed_within(tolerance_km: float) -> Column:
    """One row for the busiest of the `seeds` near enough to a trip's `line`, or none."""

    def compared(seed: Column) -> Column:
        return seed.withField(
            "off_km", _mean_waypoint_distance_km("line", seed["seed_line"])
        ).dropFields("seed_line")

    near = F.filter(
        transform("seeds", compared), lambda seed: seed["off_km"] <= tolerance_km
    )
    return inline(F.slice(sort_array(near, asc=False), 1, 1))


def _grid_position(tolerance_km: float) -> list[Column]:
    """A shape's start, middle, end and length, in units of which similar shapes differ by less than a half."""
    cells_per_degree = geo.KM_PER_DEGREE / (2 * tolerance_km)
    places = [col("line")[number] for number in (0, WAYPOINTS // 2, WAYPOINTS - 1)]
    return [
        *[
            place[axis] * cells_per_degree
            for place in places
            for axis in ("lon", "lat")
        ],
        2 * log2("length_km"),
    ]


def assign_routes(shapes: DataFrame, tolerance_km: float) -> DataFrame:
    """The trips that follow a route, each with its `route_id` and how far it lies `off_km` from it on average.

    Trips that share a cell of the grid of shapes seed a route with their mean line. Every trip then joins the busiest
    seed within the tolerance from the cells around its own, which heals routes that the grid cut in two. Trips are
    never compared with each other, and each with only a bounded number of seeds. These come as one list, so a task
    holds each trip once however many seeds are near it.
    """
    position = _grid_position(tolerance_km)
    placed = shapes.withColumn("cell", xxhash64(*map(floor, position)))
    figures = [
        count("*").alias("trips"),
        avg("length_km").alias("length_km"),
        _mean_polyline(),
    ]
    cells = materialize(placed.groupBy("cell").agg(*figures), "shape-cells")

    axes = {f"axis_{number}": value for number, value in enumerate(position)}
    seeds = cells.filter(col("trips") > 1).withColumns(
        {"route_id": format_string("%016x", "cell"), **axes}
    )
    for axis in axes:
        seeds = seeds.withColumn(
            axis, explode(array(floor(col(axis) - 0.5), floor(col(axis) + 0.5)))
        )
    around = seeds.select(
        xxhash64(*axes).alias("cell"),
        "trips",
        "route_id",
        col("line").alias("seed_line"),
    )
    offered = around.join(broadcast_if_small(cells.select("cell")), "cell", "left_semi")
    by_cell = offered.groupBy("cell").agg(
        collect_list(struct("trips", "route_id", "seed_line")).alias("seeds")
    )
    return (
        placed.join(materialize_lookup_table(by_cell, "route-seeds"), "cell")
        .select(*_TRIP_KEYS, "line", _most_frequent_seed_within(tolerance_km))
        .groupBy(*_TRIP_KEYS)
        .agg(F.max(struct("trips", "route_id", "off_km", "line")).alias("choice"))
        .select(*_TRIP_KEYS, "choice.line", "choice.route_id", "choice.off_km")
    )


def discover_routes(
    marks: DataFrame, tolerance_km: float = 3.0, min_trips: int = 3
) -> DataFrame:
    """One row per customary route, busiest first: its traffic, its ends and its mean line as well-known text."""
    line = col("line")
    points = transform(
        line, lambda point: format_string("%.5f %.5f", point["lon"], point["lat"])
    )
    start, end = line[0], line[WAYPOINTS - 1]
    ends = {
        "start_lon": start["lon"],
        "start_lat": start["lat"],
        "end_lon": end["lon"],
        "end_lat": end["lat"],
    }
    return (
        assign_routes(materialize(trip_shapes(marks), "shapes"), tolerance_km)
        .groupBy("route_id")
        .agg(
            count("*").alias("trips"),
            count_distinct("vessel_id").alias("vessels"),
            avg("length_km").alias("length_km"),
            avg(elapsed_ms(col("start_ts"), col("end_ts")) / MINUTE_MS).alias(
                "mean_minutes"
            ),
            avg("off_km").alias("spread_km"),
            _mean_polyline(),
        )
        .filter(col("trips") >= min_trips)
        .withColumns(
            {
                **ends,
                "line_wkt": concat(
                    lit("LINESTRING ("), array_join(points, ", "), lit(")")
                ),
            }
        )
        .drop("line")
        .orderBy(desc("trips"), "route_id")
    )


def lane_crossings(marks: DataFrame) -> DataFrame:
    """One row for each trip and lane that it sails. A lane is a grid cell sailed in one compass sector."""
    harbour = xxhash64(*geo.cell_columns(_HARBOUR_CELLS_PER_DEGREE).values())
    return _aggregate_by_trip(
        marks.withColumns(geo.cell_columns(_LANE_CELLS_PER_DEGREE)),
        _LANE_KEYS,
        count("*").alias("marks"),
        avg("knots").alias("knots"),
        F.min("along_km").alias("along_km"),
        min_by(harbour, "along_km").alias("harbour"),
    )


def _lane_anomaly_scores(marks: DataFrame) -> DataFrame:
    """For each trip: how empty its lanes are (`path`), how unlike the others there it moves (`pace`), and its harbour.

    A trip is left out of the norm that it is measured against.
    """
    crossings = materialize(lane_crossings(marks), "crossings")
    knots = col("knots")
    weight = col("marks")
    norms = crossings.groupBy(*_LANE_KEYS).agg(
        (count("*") - 1).alias("peers"),
        F.sum(knots).alias("knots_sum"),
        F.sum(knots * knots).alias("squares_sum"),
    )
    peers = when(col("peers") >= _MIN_PEERS, col("peers"))
    usual = (col("knots_sum") - knots) / peers
    variance = greatest(
        (col("squares_sum") - knots * knots) / peers - usual * usual,
        lit(_MIN_SPREAD_KNOTS**2),
    )
    off_pace = F.abs(knots - usual) / sqrt(variance)
    return (
        crossings.join(materialize_lookup_table(norms, "lane-norms"), _LANE_KEYS)
        .groupBy(*_TRIP_KEYS)
        .agg(
            (-F.sum(weight * log1p("peers")) / F.sum(weight)).alias("path"),
            log1p(
                try_divide(
                    F.sum(weight * off_pace), F.sum(when(peers.isNotNull(), weight))
                )
            ).alias("pace"),
            min_by("harbour", "along_km").alias("harbour"),
        )
    )


def _with_hour_anomaly_score(trips: DataFrame) -> DataFrame:
    """Add `hour`: how surprising it is, going by the other departures from the harbour, to leave in this watch."""
    timed = trips.withColumn(
        "watch", floor(utc_hour(col("start_ts")) * _TIME_BUCKETS_PER_DAY / 24)
    )
    all_day = F.sum("count").over(Window.partitionBy("harbour"))
    surprise = -log(col("count") / (all_day - 1 + _TIME_BUCKETS_PER_DAY))
    watches = (
        timed.groupBy("harbour", "watch")
        .count()
        .select("harbour", "watch", surprise.alias("hour"))
    )
    return timed.join(
        materialize_lookup_table(watches, "departures"), ["harbour", "watch"]
    )


def unusual_trips(marks: DataFrame) -> DataFrame:
    """Every trip with its `rank`, most unusual first.

    `path_score`, `pace_score` and `hour_score` say by how many standard deviations the trip is odder than the mean
    trip in where it sails, how fast it sails there and when it leaves. `score` is their sum, and `main_reason` names
    the greatest.
    """
    aspects = ("path", "pace", "hour")
    moments = {
        f"{name}_{of.__name__}": of(name)
        for name in aspects
        for of in (avg, stddev_pop)
    }
    oddities = _with_hour_anomaly_score(
        materialize(_lane_anomaly_scores(marks), "trips")
    )
    trips, usual = materialize_and_measure(oddities, "oddities", **moments)

    def standardised(name: str) -> Column:
        mean = usual[f"{name}_avg"] or 0.0
        spread = max(usual[f"{name}_stddev_pop"] or 0.0, 1e-6)
        return coalesce((col(name) - mean) / spread, lit(0.0))

    scores = {name: standardised(name) for name in aspects}
    named_scores = [
        struct(score.alias("score"), lit(name).alias("name"))
        for name, score in scores.items()
    ]
    scored = trips.select(
        *_TRIP_KEYS,
        F.round(sum(scores.values()), 6).alias("score"),
        greatest(*named_scores)["name"].alias("main_reason"),
        *[score.alias(f"{name}_score") for name, score in scores.items()],
    )
    return with_rank(scored, "score", ["vessel_id", "start_ts"]).orderBy("rank")
