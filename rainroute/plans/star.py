"""Build the star schema, stage it as CSV, load it, and expose it as SQL views."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rainroute.date_window import DateWindow
from rainroute.operators.cleaning import deduplicate, usable_flights, filter_to_window
from rainroute.operators.dimensions import (
    airport_codes,
    build_airport_dimension,
    build_date_dimension,
    build_schedule_dimension,
)
from rainroute.operators.facts import (
    RouteEnd,
    aggregate_route_day_metrics,
    route_day_weather,
)
from rainroute.operators.weather import daily_precipitation
from rainroute.runtime import files
from rainroute.runtime.concurrency import run_concurrently
from rainroute.runtime.scratch import checkpoint
from rainroute.schemas import WAREHOUSE
from rainroute.storage.staging import (
    StagedTable,
    WriteMode,
    read_staged,
    validate_rows,
    stage_table,
)
from rainroute.storage.warehouse import Warehouse

StarSchema = Mapping[str, DataFrame]


@dataclass(frozen=True)
class StagingPaths:
    """Base staging path for each table. Files are written to the ``<table>.csv`` subfolder."""

    flights: str
    dates: str
    airports: str
    final_dataset: str

    @classmethod
    def all_in(cls, folder: str) -> StagingPaths:
        return cls(folder, folder, folder, folder)

    def folder(self, table: str) -> str:
        return f"{getattr(self, table)}/{table}.csv"


def build_star(
    reports: DataFrame,
    observations: DataFrame,
    window: DateWindow,
    arrival_key: RouteEnd = "dest",
) -> StarSchema:
    """Build the four tables for a date window from raw flight reports and station observations.

    Route-days and observations feed three of the tables, so they are checkpointed eagerly to avoid recomputation.
    """
    flights = usable_flights(reports, window)
    shared_inputs = aggregate_route_day_metrics(deduplicate(flights)), filter_to_window(
        observations, window, "date"
    )
    route_days, observations = run_concurrently(
        reports.sparkSession, (partial(checkpoint, df) for df in shared_inputs)
    )
    return assemble_star(flights, route_days, observations, arrival_key)


def assemble_star(
    flights: DataFrame,
    route_days: DataFrame,
    observations: DataFrame,
    arrival_key: RouteEnd = "dest",
) -> StarSchema:
    """Lazily build the four tables from one date window's usable flights, route-days and observations."""
    return {
        "flights": build_schedule_dimension(flights),
        "dates": build_date_dimension(route_days),
        "airports": build_airport_dimension(observations, airport_codes(route_days)),
        "final_dataset": route_day_weather(
            route_days, daily_precipitation(observations), arrival_key=arrival_key
        ),
    }


def stage_star(
    star: StarSchema,
    staging_paths: StagingPaths,
    mode: WriteMode = "overwrite",
    quarantine: str | None = None,
) -> list[StagedTable]:
    """Stage every non-empty table. Empty tables are reported and do not block the others.

    If ``quarantine`` is set, rows that the warehouse would reject are written to a per-table subfolder of it.
    """
    actions = (
        partial(
            stage_table,
            table,
            df,
            staging_paths.folder(table),
            mode,
            quarantine and f"{quarantine}/{table}",
        )
        for table, df in star.items()
    )
    return run_concurrently(_get_session(star), actions)


def load_star(
    staged_tables: Sequence[StagedTable],
    warehouse: Warehouse,
    mode: WriteMode = "overwrite",
) -> None:
    """Create any missing tables and load only the files from the given ``stage_star`` result.

    Tables are committed in order, so facts are never visible before their dimensions.
    """
    warehouse.create_tables(staged.table for staged in staged_tables)
    for staged in staged_tables:
        warehouse.load(staged, mode)


def load_folders(
    staging_paths: StagingPaths, warehouse: Warehouse, mode: WriteMode = "overwrite"
) -> list[str]:
    """Load all files in the staging folders, from any run, and return the names of the tables that had files.

    The files are untrusted, so all are validated before any table is modified.
    """
    spark = warehouse.spark
    folders = {table: staging_paths.folder(table) for table in WAREHOUSE}
    staged_dfs = {
        table: read_staged(spark, [folder], WAREHOUSE[table])
        for table, folder in folders.items()
        if files.list_names(spark, folder)
    }
    for table, df in staged_dfs.items():
        validate_rows(table, df)
    warehouse.create_tables()
    for table, df in staged_dfs.items():
        warehouse.insert(table, df, mode)
    return list(staged_dfs)


def run_sql(star: StarSchema, statement: str) -> DataFrame:
    """Register each table as a temporary view of the same name and run a SQL statement against the views."""
    for table, df in star.items():
        df.createOrReplaceTempView(table)
    return _get_session(star).sql(statement)


def _get_session(star: StarSchema) -> SparkSession:
    return next(iter(star.values())).sparkSession
