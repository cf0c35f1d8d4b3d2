"""Test models against dense linear algebra references and evaluate them on held-out dates."""

from datetime import date
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rainroute import schemas
from rainroute.dataset import Dataset
from rainroute.models import airport_models, fixed_effects, predictions, queries
from rainroute.runtime.scratch import ConvergenceError
from tests.builders import day, make_flight, table
from tests.comparing import assert_same_rows, expected_records

FLIGHT_WEATHER = {**schemas.FLIGHT, "pcpn_dep": "double", "pcpn_arr": "double"}
CUTOFF = date(2017, 9, 1)
CLUSTER_FEATURES = ["wet_share", "dry_delay", "extra_minutes"]


def fit_dummy_variable_regression(rows: list[dict]) -> list[float]:
    pdf = pd.DataFrame(rows).assign(
        route=[repr((row["origin"], row["dest"])) for row in rows]
    )
    dummies = pd.get_dummies(pdf[["route", "op_carrier", "fl_date"]].astype(str))
    design = np.column_stack([pdf["pcpn_dep"], pdf["pcpn_arr"], dummies]).astype(float)
    return np.linalg.lstsq(
        design.T @ design, design.T @ pdf["arr_delay"].to_numpy(), rcond=1e-12
    )[0][:2].tolist()


def make_rainy_flights(rain_fn) -> list[dict]:
    """Build an unbalanced flight panel in which one carrier shares no route or date with the others."""
    rng = Random(4)
    trips = [
        (rng.randint(1, 6), *rng.sample("ABCD", 2), rng.choice("XY"))
        for _ in range(150)
    ]
    return [
        make_flight(
            day_num,
            origin,
            dest,
            op_carrier=carrier,
            arr_delay=rng.gauss(day_num, 9),
            **rain_fn(day_num, origin, dest),
        )
        for day_num, origin, dest, carrier in [*trips, (9, "E", "F", "Z")]
    ]


def seeded_random(*key) -> float:
    return Random(repr(key)).random()


def test_controlled_effect_matches_dummy_variable_regression(spark, folder):
    required_cols = ("arr_delay", "op_carrier", "pcpn_dep", "pcpn_arr")
    rows = [
        row
        for row in expected_records(folder, "flight_weather")
        if all(row[name] is not None for name in required_cols)
    ]
    expected_slopes = (
        pytest.approx(fit_dummy_variable_regression(rows), rel=1e-7)
        if rows
        else [None, None]
    )
    actual = queries.controlled_rain_effect(spark, folder).collect()
    assert [(row.term, row.flights) for row in actual] == [
        ("pcpn_dep", len(rows)),
        ("pcpn_arr", len(rows)),
    ]
    assert [row.minutes_per_inch for row in actual] == expected_slopes


def test_slopes_are_invariant_to_constant_route_offset(spark):
    rows = make_rainy_flights(
        lambda day_num, origin, dest: {
            "pcpn_dep": seeded_random(day_num, origin),
            "pcpn_arr": seeded_random(day_num, dest),
        }
    )
    shifted = [
        {**row, "arr_delay": row["arr_delay"] + 1000 * (row["origin"] == "A")}
        for row in rows
    ]
    actual = fixed_effects.estimate_controlled_rain_effect(
        table(spark, FLIGHT_WEATHER, shifted)
    )
    assert [row.minutes_per_inch for row in actual.collect()] == pytest.approx(
        fit_dummy_variable_regression(rows), rel=1e-6
    )


def test_controlled_effect_converges_or_raises_with_thousands_of_dates(spark):
    rng = Random(6)
    rows = [
        make_flight(
            day_num,
            *rng.sample("ABCD", 2),
            op_carrier=rng.choice("XYZ"),
            arr_delay=rng.gauss(day_num % 7, 9),
        )
        | {"pcpn_dep": rng.random(), "pcpn_arr": rng.random()}
        for day_num in [*range(2100)] * 4
    ]
    flights = table(spark, FLIGHT_WEATHER, rows)
    actual = fixed_effects.estimate_controlled_rain_effect(flights).collect()
    assert [row.minutes_per_inch for row in actual] == pytest.approx(
        fit_dummy_variable_regression(rows), rel=1e-7
    )
    with pytest.raises(ConvergenceError):
        fixed_effects.estimate_controlled_rain_effect(flights, max_passes=1)


def test_slopes_are_null_when_rain_is_collinear_with_fixed_effects(spark):
    rows = make_rainy_flights(
        lambda day_num, origin, dest: {
            "pcpn_dep": seeded_random(day_num) + seeded_random(origin),
            "pcpn_arr": seeded_random(day_num, dest),
        }
    )
    actual = fixed_effects.estimate_controlled_rain_effect(
        table(spark, FLIGHT_WEATHER, rows)
    )
    assert [row.minutes_per_inch for row in actual.collect()] == [None, None]


def test_airports_are_assigned_to_nearest_centroid(spark, folder):
    flights = pd.DataFrame(
        expected_records(folder, "flight_weather"),
        columns=["origin", "rain", "arr_delay"],
    ).dropna()
    expected = []
    for origin, group in flights.groupby("origin"):
        wet, dry = (
            group["arr_delay"][group["rain"] == state] for state in ("wet", "dry")
        )
        if min(len(wet), len(dry)) >= 10:
            expected.append(
                (
                    origin,
                    len(wet) / (len(wet) + len(dry)),
                    dry.mean(),
                    wet.mean() - dry.mean(),
                )
            )
    clustered = queries.cluster_airports_by_rain_response(spark, folder)
    assert_same_rows(clustered.drop("cluster"), expected)
    if expected:
        actual = clustered.toPandas()
        scaled_features = (
            actual[CLUSTER_FEATURES] - actual[CLUSTER_FEATURES].mean()
        ) / actual[CLUSTER_FEATURES].std(ddof=0)
        centroids = scaled_features.groupby(actual["cluster"]).mean()
        assert list(centroids.index) == [0, 1, 2, 3]
        distances = np.linalg.norm(
            scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
        )
        assert list(distances.argmin(axis=1)) == list(actual["cluster"])


@pytest.mark.parametrize("distinct_points", [1, 3])
def test_cluster_count_is_capped_by_distinct_points(spark, distinct_points):
    rows = [(f"A{i}", 0.3, float(i % distinct_points), 5.0) for i in range(9)]
    features_df = table(
        spark, {"origin": "string", **dict.fromkeys(CLUSTER_FEATURES, "double")}, rows
    )
    clusters = (
        airport_models.cluster_responses(features_df)
        .select("dry_delay", "cluster")
        .distinct()
        .collect()
    )
    assert sorted(row.cluster for row in clusters) == list(range(distinct_points))


def test_late_arrival_model_outperforms_base_rate(spark, sample_folder):
    flights = pd.DataFrame(expected_records(sample_folder, "flight_weather")).dropna(
        subset="arr_delay"
    )
    is_train = flights["fl_date"] < CUTOFF
    predicted = queries.predict_late_arrivals(spark, sample_folder).toPandas()
    is_late = predicted["late"]
    assert (len(predicted), is_late.sum()) == (
        (~is_train).sum(),
        (flights["arr_delay"][~is_train] > 30).sum(),
    )

    def log_loss(probability) -> float:
        return -np.mean(np.where(is_late, np.log(probability), np.log(1 - probability)))

    roc_auc = (
        predicted["probability"].rank()[is_late].mean() - (is_late.sum() + 1) / 2
    ) / (~is_late).sum()
    assert roc_auc > 0.68
    assert log_loss(predicted["probability"]) < 0.95 * log_loss(
        (flights["arr_delay"][is_train] > 30).mean()
    )


def test_cancellation_model_outperforms_base_rate(spark, sample_folder):
    facts = pd.DataFrame(expected_records(sample_folder, "route_day_weather")).query(
        "qty_flights > 0"
    )
    train = facts[facts["fl_date"] < CUTOFF]
    predicted = queries.predict_weather_cancellations(spark, sample_folder).toPandas()
    assert len(predicted) == len(facts) - len(train)
    assert predicted["expected_canc"].between(0, predicted["qty_flights"]).all()
    baseline = (
        predicted["qty_flights"]
        * train["count_weather_canc"].sum()
        / train["qty_flights"].sum()
    )
    mse = [
        np.mean((estimate - predicted["count_weather_canc"]) ** 2)
        for estimate in (predicted["expected_canc"], baseline)
    ]
    assert mse[0] < 0.95 * mse[1]


def test_holdout_labels_do_not_leak_into_predictions(spark, awkward_folder):
    dataset = Dataset(spark, awkward_folder)
    cases = [
        (
            predictions.predict_late_arrivals,
            dataset.flight_weather,
            "arr_delay",
            "late",
        ),
        (
            predictions.predict_weather_cancellations,
            dataset.facts,
            "count_weather_canc",
            "count_weather_canc",
        ),
    ]
    for predict, df, outcome_col, label_col in cases:
        perturbed_df = df.withColumn(
            outcome_col,
            F.col(outcome_col) + F.when(F.col("fl_date") >= CUTOFF, 100).otherwise(0),
        )
        predicted = predict(df, CUTOFF).drop(label_col)
        assert all(0 <= row[-1] < 1000 for row in predicted.collect())
        assert_same_rows(predict(perturbed_df, CUTOFF).drop(label_col), predicted)


@pytest.mark.parametrize(
    ("history", "lowest", "highest"), [(0, 0.49, 0.51), (50, 0.0, 0.05)]
)
def test_late_probability_is_nonzero_without_positive_training_examples(
    spark, history, lowest, highest
):
    train_rows = [make_flight(1, op_carrier_fl_num=number) for number in range(history)]
    unseen_flight = make_flight(9, "NEW", op_carrier=None, crs_dep_time=None)
    (prediction,) = predictions.predict_late_arrivals(
        table(spark, FLIGHT_WEATHER, [*train_rows, unseen_flight]), day(5)
    ).collect()
    assert lowest < prediction.probability < highest
