"""Refetch weather data for airport-days that are missing from the stored observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainroute.audits.weather import is_covered, find_uncovered_days
from rainroute.date_window import DateWindow
from rainroute.functions.columns import first_matching_label
from rainroute.functions.rain import parse_hundredths, to_inches
from rainroute.operators.weather import airport_readings, build_observations
from rainroute.runtime.scratch import checkpoint
from rainroute.sources.station_json import extract_stations
from rainroute.sources.weather_service import (
    RetryPolicy,
    WeatherService,
    fetch_responses,
)
from rainroute.storage.stored_table import StoredTable


def refetch_gaps(
    observations: StoredTable,
    airport_codes: DataFrame,
    window: DateWindow,
    service: WeatherService,
    responses_folder: str,
    retry_policy: RetryPolicy = RetryPolicy(),
    days_per_request: int = 92,
) -> DataFrame:
    """Refetch each airport's uncovered date ranges, upsert the readings, and return the outcome per requested day.

    Requests and responses are saved to ``responses_folder``, which must be new. If any request gets no usable
    response, the job fails before modifying the table. The ``outcome`` is ``covered``, ``missing`` (observations
    exist, but only with missing values) or ``absent`` (no observations).
    """
    gaps = checkpoint(
        find_uncovered_days(
            airport_codes, observations.read(), window
        ).withColumnRenamed("fl_date", "date")
    )
    chunk_index = F.floor(F.datediff("date", "run_start") / days_per_request)
    requests = (
        gaps.groupBy(F.col("code").alias("sids"), "run_start", chunk_index)
        .agg(F.min("date").alias("sdate"), F.max("date").alias("edate"))
        .select(
            F.xxhash64("sids", "sdate").alias("request_id"), "sdate", "edate", "sids"
        )
    )
    readings = airport_readings(
        extract_stations(
            fetch_responses(requests, service, responses_folder, retry_policy)
        )
    )
    requested_readings = readings.join(requests, "request_id").filter(
        "faa = sids AND date BETWEEN sdate AND edate"
    )
    observations.upsert(build_observations(requested_readings))

    stored_df = observations.read(observations.partitions_of(gaps))
    daily_totals = stored_df.groupBy(F.col("faa").alias("code"), "date").agg(
        to_inches(F.sum(parse_hundredths(F.col("pcpn")))).alias("pcpn"),
        F.count_if(is_covered()).alias("readings"),
    )
    outcome = first_matching_label(
        {
            "covered": F.col("readings") > 0,
            "missing": F.col("readings") == 0,
            "absent": F.lit(True),
        }
    )
    gaps_with_totals = gaps.join(daily_totals, ["code", "date"], "left")
    return checkpoint(
        gaps_with_totals.select("code", "date", "pcpn", outcome.alias("outcome"))
    )
