import math
import random
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.support import (
    DAY,
    FIX_SCHEMA,
    HOUR,
    JULY_START_MS,
    MINUTE,
    assert_rows_equal,
    make_df,
    haversine_km,
    report,
    collect_rows,
    run_sql,
)
from wakeline.learning import arrival, forecast, routes, speed, vessels
from wakeline.learning.least_squares import LinearModel
from wakeline.operators.classify import filter_usable_reports
from wakeline.operators.tracks import to_fixes
from wakeline.plans import learning as plans
from wakeline.plans import learning_sql as truth
from wakeline.plans.learning import LABEL_CUTOFF_TS, REPORT_CUTOFF_TS
from wakeline.sources.tables import load_reports, load_table

GULFS = ["gulf_dir", "large_gulf_dir"]


@pytest.fixture(params=[*GULFS, "awkward_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def is_real_traffic(any_dir, awkward_dir):
    return any_dir != awkward_dir


def pair_with_ground_truth(predictions, ground_truth, num_key_columns):
    """Assert that predictions and ground truth have identical keys, then return the paired rows."""
    predictions, ground_truth = (
        sorted(collect_rows(table), key=lambda row: row[:2])
        for table in (predictions, ground_truth)
    )
    assert ground_truth
    assert_rows_equal(
        [row[:num_key_columns] for row in predictions],
        [row[:num_key_columns] for row in ground_truth],
        ordered=True,
    )
    return list(zip(predictions, ground_truth))


def test_least_squares_recovers_weights_and_keeps_prior_on_empty_input(spark):
    examples = spark.range(10_000).select(
        (col("id") % 97 * 1.0).alias("a"), (col("id") % 13 * 1.0).alias("b")
    )
    features = [col("a"), col("b")]
    prior = LinearModel((1.0, 0.5))
    target = 2 * col("a") - 3 * col("b")
    assert prior.refit(examples, features, target).weights == pytest.approx(
        (2, -3), abs=1e-3
    )
    assert prior.refit(examples.limit(0), features, target) == prior


def test_robust_fit_ignores_outliers_and_fits_inliers_far_from_prior(spark):
    examples = spark.range(10_000).select("id", (col("id") % 97 + 100.0).alias("a"))
    prior = LinearModel((1.0,))
    target = when(col("id") % 5 == 0, 1e300).otherwise(3 * col("a"))
    assert prior.refit_robustly(
        examples, [col("a")], target, usual_miss=1.0
    ).weights == pytest.approx((3,), abs=1e-3)


def test_speed_model_trains_on_implausibly_high_speeds(spark):
    legs = spark.range(1000).selectExpr(
        "70D AS speed", "35F AS knots_in", "float(NULL) AS knots_out"
    )
    assert speed.fit(legs).weights[2] == pytest.approx(2, abs=0.01)


def test_ship_type_model_predicts_rare_classes(spark):
    rows = [
        (f"{n}-{i}", f"type {n}", [n % 15.0, n // 15.0])
        for n in range(150)
        for i in range(6 - n // 50)
    ]
    train_df = make_df(
        spark, rows, "vessel_id string, label string, features array<double>"
    )
    predictions = vessels.ShipTypeModel.fit(train_df).predict(train_df)
    assert (
        predictions.filter("predicted_type = label").select("label").distinct().count()
        == 150
    )


def test_resampling_is_robust_to_outlier_in_first_fix_of_each_minute(spark):
    clean_fixes = [
        ("v", JULY_START_MS + second * 1000, 23.0 + second / 12_000, 37.5)
        for second in range(0, 3600, 5)
    ]
    fixes_with_outliers = [
        (vessel_id, ts, lon, lat + (ts % MINUTE == 0))
        for vessel_id, ts, lon, lat in clean_fixes
    ]
    expected = routes.resample_trips(make_df(spark, clean_fixes, FIX_SCHEMA)).toArrow()
    assert len(expected) > 50
    assert_rows_equal(
        routes.resample_trips(make_df(spark, fixes_with_outliers, FIX_SCHEMA)), expected
    )


def test_forecast_error_is_at_most_half_of_stationary_baseline(
    spark, any_dir, is_real_traffic
):
    pairs = pair_with_ground_truth(
        plans.forecast_positions(spark, any_dir),
        run_sql(any_dir, truth.FORECAST_TARGETS),
        3,
    )
    assert all(
        abs(prediction[3]) <= 180 and abs(prediction[4]) <= 90
        for prediction, _ in pairs
    )
    if is_real_traffic:
        median_error_km = median(
            haversine_km(*prediction[3:], *actual[5:]) for prediction, actual in pairs
        )
        assert median_error_km <= 0.5 * median(
            haversine_km(*actual[3:]) for _, actual in pairs
        )


def test_speed_estimate_mae_is_within_tolerance(spark, any_dir, is_real_traffic):
    ground_truth = run_sql(any_dir, truth.SPEEDS_TO_ESTIMATE)
    rows = [
        row
        for row, _ in pair_with_ground_truth(
            plans.estimate_speed(spark, any_dir), ground_truth, 3
        )
    ]
    assert all(0 <= estimate < math.inf for *_, estimate in rows)
    if is_real_traffic:
        assert (
            mean(
                abs(reported - estimate)
                for _, _, reported, estimate in rows
                if reported is not None
            )
            <= 1.5
        )


def test_arrival_predictions_beat_median_baseline(spark, any_dir, is_real_traffic):
    examples = collect_rows(run_sql(any_dir, truth.PORT_ARRIVALS))
    held_out = [example for example in examples if example[1] >= REPORT_CUTOFF_TS]
    rows = [
        row
        for row, _ in pair_with_ground_truth(
            plans.predict_port_arrival(spark, any_dir), held_out, 3
        )
    ]
    assert all(0 <= minutes <= 180 for *_, minutes in rows)
    if is_real_traffic:
        baseline_minutes = median(
            (arrival_ts - ts) / MINUTE
            for _, ts, arrival_ts in examples
            if arrival_ts < REPORT_CUTOFF_TS
        )
        mae = mean(
            abs((arrival_ts - ts) / MINUTE - minutes)
            for _, ts, arrival_ts, minutes in rows
        )
        assert mae <= 0.85 * mean(
            abs((arrival_ts - ts) / MINUTE - baseline_minutes)
            for _, ts, arrival_ts, _ in rows
        )


def test_ship_types_are_learned_from_the_train_split(spark, any_dir, large_gulf_dir):
    ground_truth = run_sql(any_dir, truth.VESSEL_LABELS)
    rows = [
        row
        for row, _ in pair_with_ground_truth(
            plans.classify_ship_type(spark, any_dir), ground_truth, 3
        )
    ]
    assert {prediction for *_, prediction in rows} <= {
        label for _, split, label, _ in rows if split == "train"
    }
    if any_dir == large_gulf_dir:
        assert (
            mean(
                prediction == label
                for _, split, label, prediction in rows
                if split == "test"
            )
            >= 0.5
        )


def test_vessel_clusters_have_low_within_cluster_variance(
    spark, any_dir, is_real_traffic
):
    rows = [
        row
        for row, _ in pair_with_ground_truth(
            plans.cluster_vessels(spark, any_dir),
            run_sql(any_dir, truth.SPEED_HABITS),
            4,
        )
    ]
    points = np.array([row[1:4] for row in rows]) / (1, 1, 20)
    clusters = np.array([row[4] for row in rows])
    assert set(clusters) <= set(range(5))
    if is_real_traffic:
        squared_distances = np.array(
            [((points - points[clusters == n].mean(0)) ** 2).sum(1) for n in range(5)]
        )
        assert (squared_distances.argmin(0) == clusters).mean() >= 0.95
        assert (
            squared_distances[clusters, range(len(rows))].sum()
            <= 0.25 * ((points - points.mean(0)) ** 2).sum()
        )


def test_held_out_labels_do_not_leak_into_model(spark, gulf_dir):
    reports = filter_usable_reports(load_reports(spark, gulf_dir))
    registry = load_table(spark, gulf_dir, "vessel_registry")
    masked_label = when(
        col("declared_ts") < LABEL_CUTOFF_TS, col("ship_type")
    ).otherwise("raft")
    baseline_df, masked_df = (
        vessels.classify_ship_types(reports, labels, LABEL_CUTOFF_TS).select(
            "vessel_id", "predicted_type"
        )
        for labels in (registry, registry.withColumn("ship_type", masked_label))
    )
    assert_rows_equal(baseline_df, masked_df)


def test_predicted_type_is_null_without_training_labels(spark):
    registry = make_df(
        spark,
        [("v", JULY_START_MS, "tug")],
        "vessel_id string, declared_ts bigint, ship_type string",
    )
    reports = make_df(spark, [report()])
    assert_rows_equal(
        vessels.classify_ship_types(reports, registry, JULY_START_MS),
        [("v", "test", "tug", None)],
    )
    assert_rows_equal(
        vessels.classify_ship_types(reports, registry, JULY_START_MS + 1),
        [("v", "train", "tug", "tug")],
    )


def test_held_out_speeds_do_not_leak_into_estimates(spark, gulf_dir):
    reports = load_reports(spark, gulf_dir)
    masked_speed = when(col("timestamp") < REPORT_CUTOFF_TS, col("speed")).otherwise(
        33.0
    )
    baseline_df, masked_df = (
        speed.estimate_speeds(to_fixes(df, "speed"), REPORT_CUTOFF_TS).drop("speed")
        for df in (reports, reports.withColumn("speed", masked_speed))
    )
    assert_rows_equal(baseline_df, masked_df)


def test_predictions_do_not_look_ahead(spark, gulf_dir):
    fixes = to_fixes(load_reports(spark, gulf_dir), "speed", "course")
    zones = load_table(spark, gulf_dir, "sea_zones")
    examples = arrival.backtest(fixes, zones, REPORT_CUTOFF_TS)
    as_of_ts = (
        examples.filter(col("arrival_ts") - col("timestamp") > 20 * MINUTE)
        .agg(F.max("timestamp"))
        .first()[0]
    )
    is_past = col("timestamp") <= as_of_ts
    moored_values = {"lon": 23.625, "lat": 37.932, "speed": 0.0}
    masked_columns = {
        name: when(is_past, col(name)).otherwise(value)
        for name, value in moored_values.items()
    }
    for predict in (
        lambda df: forecast.backtest(df, REPORT_CUTOFF_TS),
        lambda df: arrival.backtest(df, zones, REPORT_CUTOFF_TS).drop("arrival_ts"),
    ):
        baseline_df = predict(fixes).filter(is_past)
        masked_df = predict(fixes.withColumns(masked_columns))
        assert_rows_equal(
            masked_df.join(baseline_df, ["vessel_id", "timestamp"], "left_semi"),
            baseline_df,
        )


def generate_crossing(rng, vessel_id, start_ts, bulge=0.0, minutes=60, eastward=True):
    """Yield synthetic position fixes for a 26 km crossing that curves north by `bulge` degrees."""
    for minute in range(minutes + 1):
        progress = minute / minutes
        lon = 23.0 + 0.3 * (progress if eastward else 1 - progress)
        lat = 37.5 + bulge * math.sin(math.pi * progress)
        yield vessel_id, start_ts + minute * MINUTE, lon + rng.gauss(
            0, 0.0001
        ), lat + rng.gauss(0, 0.0001)


@pytest.fixture(scope="module")
def strait_marks(spark):
    rng = random.Random(9)
    morning_ts = JULY_START_MS + 9 * HOUR
    fixes = [
        fix
        for day in range(30)
        for fix in generate_crossing(rng, f"east-{day % 3}", morning_ts + day * DAY)
    ]
    fixes += [
        fix
        for day in range(20)
        for fix in generate_crossing(
            rng, "west", JULY_START_MS - 30 * MINUTE + day * DAY, eastward=False
        )
    ]
    fixes += [
        fix
        for day in range(10)
        for fix in generate_crossing(rng, "coastal", morning_ts + day * DAY, bulge=0.1)
    ]
    fixes += [
        *generate_crossing(rng, "detour", morning_ts, bulge=-0.15),
        *generate_crossing(rng, "racer", morning_ts, minutes=20),
    ]
    fixes += generate_crossing(rng, "night", JULY_START_MS + 2 * HOUR)
    fixes += [
        ("moored", JULY_START_MS, 23.0, 37.5),
        ("moored", JULY_START_MS + MINUTE, 23.0, 37.5),
    ]
    fixes += [
        ("east-0", morning_ts + 30_000, 0.0, 0.0),
        ("east-0", morning_ts + 20 * MINUTE, 0.0, 0.0),
    ]
    return routes.resample_trips(make_df(spark, fixes, FIX_SCHEMA))


def test_routes_are_split_by_direction_and_path_despite_spikes_and_day_boundaries(
    strait_marks,
):
    east, west, coastal = routes.discover_routes(strait_marks).collect()
    assert [(route.trips, route.vessels) for route in (east, west, coastal)] == [
        (32, 5),
        (20, 1),
        (10, 1),
    ]
    assert (
        east.start_lon,
        east.end_lon,
        west.start_lon,
        west.end_lon,
    ) == pytest.approx((23, 23.3, 23.3, 23), abs=0.01)
    assert (east.length_km, west.length_km) == pytest.approx((26.5, 26.5), abs=0.2)
    midpoint = coastal.line_wkt.removeprefix("LINESTRING (").split(", ")[
        routes.WAYPOINTS // 2
    ]
    assert tuple(map(float, midpoint.split())) == pytest.approx((23.15, 37.6), abs=0.01)


def test_continuously_reporting_ferry_has_one_trip_per_crossing(spark):
    rng, fixes = random.Random(10), []
    for crossing_index in range(40):
        fixes += generate_crossing(
            rng,
            "ferry",
            JULY_START_MS + crossing_index * 80 * MINUTE,
            eastward=crossing_index % 2 == 0,
        )
        vessel_id, arrival_ts, *berth = fixes[-1]
        fixes += [
            (vessel_id, ts, *berth)
            for ts in range(arrival_ts + 5_000, arrival_ts + 20 * MINUTE, 5_000)
        ]
    routes_df = routes.discover_routes(
        routes.resample_trips(make_df(spark, fixes, FIX_SCHEMA))
    )
    endpoints_df = routes_df.select(
        "trips", F.round("start_lon", 1), F.round("end_lon", 1)
    )
    assert_rows_equal(endpoints_df, [(20, 23.0, 23.3), (20, 23.3, 23.0)])


def test_anomalous_trips_rank_first_with_expected_reasons(strait_marks):
    ranking = routes.unusual_trips(strait_marks).collect()
    assert [trip.rank for trip in ranking] == list(range(1, 64))
    reasons = {trip.vessel_id: trip.main_reason for trip in ranking[:3]}
    assert reasons == {"detour": "path", "racer": "pace", "night": "hour"}


@pytest.mark.parametrize("tables", ["gulf_dir", "awkward_dir"])
def test_routes_and_rankings_contain_no_nulls_or_nans(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    route_rows = collect_rows(plans.discover_routes(spark, data_dir))
    ranking = collect_rows(plans.unusual_trips(spark, data_dir))
    assert ranking and sum(route[1] for route in route_rows) <= len(ranking)
    assert all(
        value is not None and value == value
        for row in route_rows + ranking
        for value in row
    )
