"""Fetch daily precipitation for many airports from a weather service."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainroute.date_window import DateWindow
from rainroute.operators.cleaning import filter_to_window
from rainroute.operators.weather import restrict_to_airports, station_observations
from rainroute.runtime.scratch import checkpoint, land, new_scratch_path
from rainroute.schemas import STATION_REQUEST, STATION_RESPONSE, to_ddl
from rainroute.sources.station_json import extract_stations, parse_bodies

# Maps request rows to response rows. Every request needs a response, which may span several rows.
WeatherService = Callable[[DataFrame], DataFrame]

# Query parameters that request precipitation and the station metadata the tables need.
_REQUEST_PARAMS = {
    "elems": "pcpn",
    "output": "json",
    "meta": "name,state,ll,uid,elev,sids",
}

# Codes are numbered within this many hash buckets to avoid a global sort.
_REQUEST_PARALLELISM = 8


@dataclass(frozen=True)
class RetryPolicy:
    """Exponential backoff settings: total attempts and the delay before the first retry, which doubles each time."""

    attempts: int = 4
    pause_seconds: float = 1.0


class FailedRequestsError(RuntimeError):
    """Raised when some requests have no valid response after all attempts."""


def plan_requests(
    codes: DataFrame,
    window: DateWindow,
    codes_per_request: int = 25,
    days_per_request: int = 92,
) -> DataFrame:
    """Build a deterministic set of requests that covers every ``code`` and day exactly once."""
    bucket = F.pmod(F.xxhash64("code"), F.lit(_REQUEST_PARALLELISM))
    row_number = F.row_number().over(Window.partitionBy(bucket).orderBy("code"))
    batches = (
        codes.select(
            "code",
            bucket.alias("lane"),
            F.floor((row_number - 1) / codes_per_request).alias("batch"),
        )
        .groupBy("lane", "batch")
        .agg(F.array_join(F.sort_array(F.collect_list("code")), ",").alias("sids"))
    )
    request_id = (
        F.col("batch") * _REQUEST_PARALLELISM + F.col("lane")
    ) * window.days + F.datediff("sdate", F.lit(window.start))
    return batches.withColumn(
        "sdate", F.explode(window.dates(days_per_request))
    ).select(
        request_id.alias("request_id"),
        "sdate",
        F.least(F.date_add("sdate", days_per_request - 1), F.lit(window.end)).alias(
            "edate"
        ),
        "sids",
    )


def fetch_responses(
    requests: DataFrame,
    service: WeatherService,
    landing_dir: str | None = None,
    patience: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Fetch a valid response for every request, each with the start date of its request.

    A response is valid if it is a complete document with a list of stations, even an empty one. Requests with an
    invalid or missing response are retried. If retries are exhausted, the job fails, because missing weather data
    would silently drop route-days from the fact table.

    Requests and all responses are saved under ``requests`` and ``answers`` in a new ``landing_dir`` and are kept even
    after a failure. Downstream steps never call the service again.
    """
    landing_dir = landing_dir or new_scratch_path(requests.sparkSession, "responses")
    pending, all_valid = (
        land(requests.select(*STATION_REQUEST), f"{landing_dir}/requests"),
        None,
    )
    for attempt in range(1, patience.attempts + 1):
        validated = parse_bodies(service(pending)).select(
            *STATION_RESPONSE, F.isnotnull("document.data").alias("usable")
        )
        responses = land(validated, f"{landing_dir}/answers/attempt={attempt}")
        new_valid = responses.filter("usable").select(*STATION_RESPONSE)
        all_valid = new_valid if all_valid is None else all_valid.union(new_valid)
        completed = (
            responses.groupBy("request_id")
            .agg(F.every("usable").alias("whole"))
            .filter("whole")
        )
        pending = pending.join(completed, "request_id", "left_anti")
        if pending.isEmpty():
            return all_valid
        if attempt < patience.attempts:
            time.sleep(patience.pause_seconds * 2 ** (attempt - 1))
    failed_sample = (
        "{} ({} to {}, {})".format(*request)
        for request in pending.sort("request_id").take(20)
    )
    raise FailedRequestsError(
        f"No usable answer to {pending.count()} requests kept in {landing_dir}: {'; '.join(failed_sample)}"
    )


def fetch_observations(
    codes: DataFrame,
    window: DateWindow,
    service: WeatherService,
    patience: RetryPolicy = RetryPolicy(),
    **request_sizes: int,
) -> DataFrame:
    """Fetch the service's current observations for the given airports and date window."""
    codes = checkpoint(codes)
    responses = fetch_responses(
        plan_requests(codes, window, **request_sizes), service, patience=patience
    )
    observations = filter_to_window(
        station_observations(extract_stations(responses)), window, "date"
    )
    return restrict_to_airports(observations, codes)


def http_service(
    url: str,
    max_connections: int = 8,
    attempts: int = 4,
    pause_seconds: float = 1.0,
    timeout_seconds: float = 60.0,
    opener: Callable = urlopen,
) -> WeatherService:
    """Create a service that sends HTTP GET requests from the executors, at most ``max_connections`` at a time.

    Failed requests are retried with exponential backoff. If retries are exhausted, the job fails.
    """

    def download(request: dict) -> str:
        query = urlencode(
            {
                "sdate": request["sdate"],
                "edate": request["edate"],
                "sids": request["sids"],
                **_REQUEST_PARAMS,
            }
        )
        for attempt in range(1, attempts + 1):
            try:
                with opener(f"{url}?{query}", timeout=timeout_seconds) as response:
                    return response.read().decode("utf-8", errors="replace")
            except (OSError, HTTPException):
                if attempt == attempts:
                    raise
                time.sleep(pause_seconds * 2 ** (attempt - 1))

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_pylist():
                body = download(request)
                fetched_at = datetime.now(UTC).replace(tzinfo=None)
                yield pa.RecordBatch.from_pylist(
                    [{**request, "fetched_at": fetched_at, "body": body}]
                )

    def send_requests(requests: DataFrame) -> DataFrame:
        repartitioned = requests.select(*STATION_REQUEST).repartition(
            max_connections, "request_id"
        )
        return repartitioned.mapInArrow(fetch_partition, to_ddl(STATION_RESPONSE))

    return send_requests
