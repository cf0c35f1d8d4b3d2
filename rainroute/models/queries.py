"""Entry points that fit the models on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from rainroute.dataset import Dataset
from rainroute.models import airport_models, fixed_effects, predictions


def controlled_rain_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate delay minutes per inch of rain at origin and destination, controlling for route, carrier and date."""
    return fixed_effects.estimate_controlled_rain_effect(
        Dataset(spark, folder).flight_weather
    )


def fit_airport_rain_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear model of delay on origin and destination rain for each departure airport."""
    return airport_models.fit_rain_models(Dataset(spark, folder).flight_weather)


def cluster_airports_by_rain_response(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster airports by rain frequency and its effect on flight delays."""
    return airport_models.cluster_responses(
        airport_models.compute_rain_responses(Dataset(spark, folder).departure_weather)
    )


def predict_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Predict late arrival probability for each flight in the window's last quarter, training on earlier flights."""
    dataset = Dataset(spark, folder)
    return predictions.predict_late_arrivals(
        dataset.flight_weather, dataset.window.last_quarter().start
    )


def predict_weather_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    """Predict weather cancellations for each route-day in the window's last quarter, training on earlier dates."""
    dataset = Dataset(spark, folder)
    return predictions.predict_weather_cancellations(
        dataset.facts, dataset.window.last_quarter().start
    )
