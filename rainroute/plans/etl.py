"""End-to-end ETL that loads the four warehouse tables from flight CSV files and weather data."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame

from rainroute.date_window import DateWindow
from rainroute.operators.cleaning import usable_flights
from rainroute.operators.dimensions import airport_codes
from rainroute.operators.facts import RouteEnd
from rainroute.operators.weather import station_observations
from rainroute.plans.star import StagingPaths, build_star, load_star, stage_star
from rainroute.runtime.scratch import temporary_folder
from rainroute.sources.flight_csv import ingest_flight_csv
from rainroute.sources.station_json import extract_stations, filter_responses_for_window
from rainroute.sources.weather_service import (
    RetryPolicy,
    WeatherService,
    fetch_responses,
    plan_requests,
)
from rainroute.storage.staging import StagedTable, WriteMode
from rainroute.storage.warehouse import Warehouse


@dataclass(frozen=True)
class EtlSettings:
    """Settings for an ETL run. ``mode`` applies to the staged files, the warehouse tables and the quarantine.

    Weather service responses are saved in a subdirectory of ``answers``, by default alongside the staged facts.
    """

    source: str
    destinations: StagingPaths
    quarantine: str
    window: DateWindow
    mode: WriteMode = "overwrite"
    arrival_key: RouteEnd = "dest"
    answers: str | None = None
    patience: RetryPolicy = RetryPolicy()


def run_etl(
    settings: EtlSettings, weather: DataFrame | WeatherService, warehouse: Warehouse
) -> list[StagedTable]:
    """Ingest the inputs, then build, stage and load the star schema. Return the staging result for each table.

    ``weather`` is either stored responses or a service to query for the airports in the flight data. All four
    tables are staged before any is loaded, so a failure during the build leaves the warehouse unchanged.
    """
    spark, window = warehouse.spark, settings.window
    with temporary_folder(spark, "etl") as temp_dir:
        flight_records = ingest_flight_csv(
            spark,
            settings.source,
            f"{temp_dir}/flights",
            f"{settings.quarantine}/lines",
            settings.mode,
        ).drop("file_name")
        if not isinstance(weather, DataFrame):
            requests = plan_requests(
                airport_codes(usable_flights(flight_records, window)), window
            )
            responses_dir = (
                settings.answers or f"{settings.destinations.final_dataset}/weather"
            )
            weather = fetch_responses(
                requests,
                weather,
                f"{responses_dir}/{window}-{uuid4().hex}",
                settings.patience,
            )
        observations = station_observations(
            extract_stations(filter_responses_for_window(weather, window))
        )
        star = build_star(flight_records, observations, window, settings.arrival_key)
        staged = stage_star(
            star, settings.destinations, settings.mode, settings.quarantine
        )
    load_star(staged, warehouse, settings.mode)
    return staged
