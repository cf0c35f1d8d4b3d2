"""Per-airport regressions of delay on rain, and clustering of airports by rain response."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainroute.analysis.correlations import filter_known_delay_and_rain
from rainroute.analysis.rain_effects import (
    filter_comparable_flights,
    wet_and_dry_aggregates,
)
from rainroute.functions.columns import alias_columns
from rainroute.functions.stats import correlation, is_non_constant
from rainroute.runtime.scratch import checkpoint

# Above this correlation, departure and arrival rain are too collinear to estimate their effects separately.
_COLLINEARITY_THRESHOLD = 0.999

_CLUSTER_FEATURES = ("wet_share", "dry_delay", "extra_minutes")

# In rare cases k-means ends with an empty cluster. Restarting with another seed fixes this.
_KMEANS_RESTARTS = 25


def fit_rain_models(flight_weather: DataFrame, min_flights: int = 30) -> DataFrame:
    """Fit a least-squares regression of arrival delay on departure and arrival rain for each origin.

    With two predictors there is a closed-form solution in terms of covariances, so a single aggregation fits every
    model without collecting any airport's flights.
    """
    dep_rain = F.col("pcpn_dep")
    arr_rain = F.col("pcpn_arr")
    delay = F.col("arr_delay")
    cov_dep_arr = F.covar_pop(dep_rain, arr_rain)
    cov_dep_delay = F.covar_pop(dep_rain, delay)
    cov_arr_delay = F.covar_pop(arr_rain, delay)
    determinant = F.var_pop(dep_rain) * F.var_pop(arr_rain) - cov_dep_arr * cov_dep_arr
    per_inch_dep = F.try_divide(
        F.var_pop(arr_rain) * cov_dep_delay - cov_dep_arr * cov_arr_delay, determinant
    )
    per_inch_arr = F.try_divide(
        F.var_pop(dep_rain) * cov_arr_delay - cov_dep_arr * cov_dep_delay, determinant
    )
    explained_variance = per_inch_dep * cov_dep_delay + per_inch_arr * cov_arr_delay
    estimates = {
        "intercept": F.avg(delay)
        - per_inch_dep * F.avg(dep_rain)
        - per_inch_arr * F.avg(arr_rain),
        "per_inch_dep": per_inch_dep,
        "per_inch_arr": per_inch_arr,
        "r2": F.when(
            is_non_constant(delay), F.try_divide(explained_variance, F.var_pop(delay))
        ),
    }
    is_identifiable = F.abs(correlation(dep_rain, arr_rain)) <= _COLLINEARITY_THRESHOLD
    return (
        filter_known_delay_and_rain(flight_weather)
        .groupBy("origin")
        .agg(
            F.count("*").alias("flights"),
            *(
                F.when(is_identifiable, value).alias(name)
                for name, value in estimates.items()
            ),
        )
        .filter(F.col("flights") >= min_flights)
    )


def compute_rain_responses(
    departure_weather: DataFrame, min_flights: int = 10
) -> DataFrame:
    """Compute wet flight share, mean dry delay and extra delay in rain for origins with enough wet and dry flights."""
    wet_count = F.col("wet_flights")
    dry_count = F.col("dry_flights")
    dry_delay = F.try_divide("dry_minutes", dry_count)
    origin_totals = (
        filter_comparable_flights(departure_weather)
        .groupBy("origin")
        .agg(*wet_and_dry_aggregates())
    )
    return origin_totals.filter(F.least(wet_count, dry_count) >= min_flights).select(
        "origin",
        (wet_count / (wet_count + dry_count)).alias("wet_share"),
        dry_delay.alias("dry_delay"),
        (F.try_divide("wet_minutes", wet_count) - dry_delay).alias("extra_minutes"),
    )


def cluster_responses(
    responses: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Add ``cluster`` by running k-means to convergence on standardised features, retrying if a cluster is empty."""
    responses = checkpoint(responses)
    points = _standardise(responses)
    num_clusters = points.select("point").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return responses.withColumn("cluster", F.lit(0))
    points = points.withColumn("features", array_to_vector(F.col("point")))
    for attempt_seed in range(seed, seed + _KMEANS_RESTARTS):
        model = KMeans(
            k=num_clusters,
            seed=attempt_seed,
            tol=1e-12,
            maxIter=1000,
            predictionCol="cluster",
        ).fit(points)
        if all(model.summary.clusterSizes):
            return model.transform(points).select(*responses.columns, "cluster")
    raise RuntimeError(
        f"k-means left a cluster empty from each of {_KMEANS_RESTARTS} starts"
    )


def _standardise(responses: DataFrame) -> DataFrame:
    """Add ``point``, an array of feature z-scores. Constant features and non-finite values become 0.

    Rounding keeps airports that differ only by floating-point error from counting as distinct.
    """
    finite_features = {
        name: F.when(F.abs(name) < float("inf"), F.col(name))
        for name in _CLUSTER_FEATURES
    }
    moments = {
        name: F.struct(
            F.avg(value), F.when(is_non_constant(value), F.stddev_pop(value))
        )
        for name, value in finite_features.items()
    }
    stats = responses.agg(*alias_columns(moments)).first()
    z_scores = (
        F.try_divide(value - F.lit(stats[name][0]), F.lit(stats[name][1]))
        for name, value in finite_features.items()
    )
    return responses.withColumn(
        "point",
        F.array(*(F.coalesce(F.round(value, 9), F.lit(0.0)) for value in z_scores)),
    )
