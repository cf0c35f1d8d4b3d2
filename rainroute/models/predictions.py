"""Predict late arrivals and weather cancellations, training on dates before a cutoff and scoring the rest."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainroute.functions.columns import alias_columns, explode_records
from rainroute.functions.dates import clock_hour
from rainroute.functions.flights import is_late
from rainroute.runtime.scratch import checkpoint
from rainroute.schemas import FLIGHT_KEY, ROUTE_DAY

# Feature hashing keeps the model size fixed regardless of cardinality and handles unseen categories.
_NUM_HASHED_FEATURES = 2**12

# Each optimiser iteration is a Spark job, and tasks smaller than this only add overhead.
_SAMPLES_PER_TASK = 100_000

# Delays build up from the first departures at about this hour until the last ones after midnight.
_FIRST_HOUR = 4

# Readings above this indicate a faulty rain gauge rather than worse weather.
_SATURATION_INCHES = 9.0


@dataclass(frozen=True)
class RateModel:
    """Logistic regression for event rates. String features are categorical, and null values are ignored."""

    features: Mapping[str, Column]
    pipeline: PipelineModel

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Mapping[str, Column],
        events: Column,
        trials: Column,
    ) -> RateModel:
        """Fit the model with a single pass over the input.

        Outcomes are counted per combination of features, and the optimiser iterates over those counts only. Features
        should therefore have low cardinality.
        """
        features = {f"_{name}": value for name, value in features.items()}
        aggregates = {"events": F.sum(events), "others": F.sum(trials - events)}
        outcome_counts = df.groupBy(*alias_columns(features)).agg(
            *alias_columns(aggregates)
        )
        outcomes = explode_records(
            {"label": 1, "weight": F.col("events")},
            {"label": 0, "weight": F.col("others")},
        )
        samples = checkpoint(
            outcome_counts.select(*features, outcomes).filter(F.col("weight") > 0)
        )
        # A pseudocount of 0.5 per class keeps the fit defined when the input is empty or has only one class.
        prior = df.sparkSession.range(2, numPartitions=1).selectExpr(
            "id AS label", "0.5D AS weight"
        )
        hasher = FeatureHasher(
            inputCols=list(features),
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        )
        regression = LogisticRegression(
            weightCol="weight", probabilityCol="_odds", regParam=1e-4, tol=1e-4
        )
        training_data = samples.unionByName(prior, allowMissingColumns=True).coalesce(
            samples.count() // _SAMPLES_PER_TASK + 1
        )
        return cls(features, Pipeline(stages=[hasher, regression]).fit(training_data))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the predicted event ``probability`` to each row."""
        scored = self.pipeline.transform(df.withColumns(self.features))
        return scored.select(
            *df.columns, vector_to_array("_odds")[1].alias("probability")
        )


def predict_late_arrivals(flight_weather: DataFrame, cutoff: date) -> DataFrame:
    """Return the actual ``late`` label and its predicted ``probability`` for each flight on or after the cutoff."""
    features = {
        **_rain_features(steps=4),
        "day_progress": F.pmod(
            clock_hour(F.col("crs_dep_time")) - _FIRST_HOUR, F.lit(24)
        )
        / 24
        - 0.5,
        "weekday": F.weekday("fl_date").cast("string"),
        "carrier": F.col("op_carrier"),
    }
    flights = flight_weather.filter(F.isnotnull("arr_delay")).withColumn(
        "late", is_late()
    )
    is_training = F.col("fl_date") < cutoff
    model = RateModel.fit(
        flights.filter(is_training), features, F.col("late").cast("int"), F.lit(1)
    )
    return model.predict(flights.filter(~is_training)).select(
        *FLIGHT_KEY, "late", "probability"
    )


def predict_weather_cancellations(facts: DataFrame, cutoff: date) -> DataFrame:
    """Predict the number of weather cancellations from rainfall for each route-day on or after the cutoff."""
    count_columns = ["qty_flights", "count_weather_canc"]
    route_days = facts.filter(F.col("qty_flights") > 0)
    is_training = F.col("fl_date") < cutoff
    model = RateModel.fit(
        route_days.filter(is_training),
        _rain_features(steps=10),
        F.least(*count_columns),
        F.col("qty_flights"),
    )
    expected = (F.col("probability") * F.col("qty_flights")).alias("expected_canc")
    return model.predict(route_days.filter(~is_training)).select(
        *ROUTE_DAY, *count_columns, expected
    )


def _rain_features(steps: int) -> dict[str, Column]:
    """Build binned rain features and missing-value indicators. The square root models rain's diminishing effect."""
    features = {}
    for name in ("pcpn_dep", "pcpn_arr"):
        inches = F.least(F.greatest(name, F.lit(0.0)), F.lit(_SATURATION_INCHES))
        binned_sqrt = F.ceil(F.sqrt(inches) * steps) / steps
        features |= {
            name: binned_sqrt * binned_sqrt,
            f"root_{name}": binned_sqrt,
            f"no_{name}": F.isnull(name).cast("double"),
        }
    return features
