"""Command-line interface. Use ``@file`` to read additional arguments, such as saved job settings, from a file."""

import argparse
import inspect
import logging
import shlex
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rainroute import catalog, schemas
from rainroute.dataset import WINDOW_SETTINGS, Dataset
from rainroute.date_window import DateWindow
from rainroute.plans.backfill import Backfill
from rainroute.plans.consolidation import consolidate
from rainroute.plans.daily_etl import DailyEtl
from rainroute.plans.etl import EtlSettings, run_etl
from rainroute.plans.fact_store import FactStore, RainStore
from rainroute.plans.incremental import append_new_days
from rainroute.plans.star import StagingPaths, load_folders
from rainroute.plans.weather_gaps import refetch_gaps
from rainroute.runtime.session import open_session
from rainroute.sources.station_json import (
    filter_responses_for_window,
    read_response_files,
)
from rainroute.sources.weather_service import WeatherService, http_service
from rainroute.storage import tables
from rainroute.storage.staging import StagedTable
from rainroute.storage.stored_table import read_stored
from rainroute.storage.warehouse import Warehouse
from rainroute.streaming.jobs import maintain_facts
from rainroute.streaming.running import catch_up, start


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rainroute").setLevel(logging.INFO)
    options.run(options)


def _etl(options: argparse.Namespace) -> None:
    """Read flight CSV files and weather data, then build, stage and load the four tables."""
    spark = open_session()
    paths = options.source, _resolve_destinations(options), options.quarantine
    settings = EtlSettings(
        *paths, _window(options), options.mode, options.arrival_key, options.answers
    )
    _print_staging_summary(
        run_etl(settings, _resolve_weather_source(spark, options), _warehouse(options))
    )


def _daily_etl(options: argparse.Namespace) -> None:
    """Incrementally load new flight CSV files and weather responses into all four tables."""
    warehouse = _warehouse(options)
    job = DailyEtl(options.source, options.staging, warehouse, _window(options))
    _print_staging_summary(job.run(_read_responses(warehouse.spark, options.responses)))


def _consolidate(options: argparse.Namespace) -> None:
    """Deduplicate a warehouse that was loaded run by run."""
    consolidate(
        Warehouse(open_session(), options.database, options.location, by_run=True)
    )


def _refetch(options: argparse.Namespace) -> None:
    """Refetch weather data for the days missing from a stored observations table."""
    dataset = Dataset(open_session(), options.data, _window(options))
    observations = tables.observation_table(dataset.spark, options.into, options.period)
    if not observations.partitions():
        observations.append(dataset.observations)
    service = http_service(options.service_url)
    outcomes = refetch_gaps(
        observations, dataset.airport_codes, dataset.window, service, options.answers
    )
    outcomes.groupBy("outcome").count().show()


def _read(options: argparse.Namespace) -> None:
    """Show or export the current rows of a stored table."""
    _write_or_show(read_stored(open_session(), options.folder), options)


def _create_tables(options: argparse.Namespace) -> None:
    """Create the warehouse tables if they do not exist."""
    warehouse = _warehouse(options)
    if options.drop:
        warehouse.drop_tables()
    warehouse.create_tables()


def _load(options: argparse.Namespace) -> None:
    """Load previously staged CSV files without rebuilding them."""
    loaded_tables = load_folders(
        _resolve_destinations(options), _warehouse(options), options.mode
    )
    print(f"loaded: {', '.join(loaded_tables) or 'nothing'}")


def _sql(options: argparse.Namespace) -> None:
    """Run an SQL statement against the warehouse tables."""
    warehouse = _warehouse(options)
    warehouse.create_tables()
    warehouse.spark.catalog.setCurrentDatabase(options.database)
    _write_or_show(warehouse.spark.sql(options.statement), options)


def _backfill(options: argparse.Namespace) -> None:
    """Backfill the star schema month by month. Rerun to resume after an interruption."""
    dataset = Dataset(open_session(), options.data, _window(options))
    Backfill(dataset.spark, options.into, dataset.window).run(
        dataset.flight_records, dataset.observations
    )


def _daily(options: argparse.Namespace) -> None:
    """Append days that have not been loaded yet to a stored fact table."""
    dataset = Dataset(open_session(), options.data, _window(options))
    fact_table = tables.fact_table(dataset.spark, options.into, options.period)
    rain_store = RainStore(dataset.spark, f"{options.into}/rain", options.period)
    rain_store.catch_up(
        filter_responses_for_window(dataset.station_responses, dataset.window)
    )
    append_new_days(
        fact_table, dataset.flight_records, rain_store.daily.read(), dataset.window
    )


def _stream(options: argparse.Namespace) -> None:
    """Update a stored fact table from newly arrived flight and weather files."""
    spark = open_session()
    records, responses = (
        spark.readStream.load(
            input_dir,
            "parquet",
            schemas.to_ddl(schema),
            maxFilesPerTrigger=options.files_per_batch,
        )
        for schema, input_dir in (
            (schemas.FLIGHT, options.flights),
            (schemas.STATION_RESPONSE, options.responses),
        )
    )
    job = maintain_facts(
        records,
        responses,
        FactStore(spark, options.into, options.period),
        _window(options),
    )
    checkpoint_dir = f"{options.into}/checkpoint"
    if options.follow:
        start(spark, job, checkpoint_dir, options.stores).awaitTermination()
    else:
        catch_up(spark, job, checkpoint_dir, options.stores)


def _query(options: argparse.Namespace) -> None:
    """Run a built-in query."""
    spark = open_session()
    for config_key, day in zip(WINDOW_SETTINGS, (options.start, options.end)):
        if day:
            spark.conf.set(config_key, str(day))
    _write_or_show(catalog.queries()[options.name](spark, options.data), options)


def _list(_options: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in catalog.queries().items():
        print(f"{name}: {inspect.getdoc(query)}")


def _print_staging_summary(staged_tables: Sequence[StagedTable]) -> None:
    lines = (
        f"{staged.table}: {staged.status}, {staged.rows} rows, {staged.set_aside} set aside"
        for staged in staged_tables
    )
    print("\n".join(lines) or "nothing to add")


def _write_or_show(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.show, truncate=False)


def _window(options: argparse.Namespace) -> DateWindow:
    return DateWindow(options.start, options.end)


def _resolve_destinations(options: argparse.Namespace) -> StagingPaths:
    return StagingPaths(
        *(
            getattr(options, f"staging_{table}") or options.staging
            for table in schemas.WAREHOUSE
        )
    )


def _warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(open_session(), options.database, options.location)


def _resolve_weather_source(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame | WeatherService:
    if options.service_url:
        return http_service(options.service_url)
    if options.documents:
        return read_response_files(spark, options.documents, options.start)
    return _read_responses(spark, options.responses)


def _read_responses(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.to_ddl(schemas.STATION_RESPONSE)).parquet(path)


class _Parser(argparse.ArgumentParser):
    def convert_arg_line_to_args(self, arg_line: str) -> list[str]:
        return shlex.split(arg_line, comments=True)


def _build_parser() -> argparse.ArgumentParser:
    window, staging, warehouse, data, stored, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    window.add_argument(
        "--start",
        type=date.fromisoformat,
        required=True,
        help="first day, as yyyy-mm-dd",
    )
    window.add_argument(
        "--end", type=date.fromisoformat, required=True, help="last day, included"
    )
    staging.add_argument("--staging", required=True, help="folder for the staged CSV")
    for table in schemas.WAREHOUSE:
        staging.add_argument(
            f"--staging-{table.replace('_', '-')}",
            metavar="FOLDER",
            help=f"another one for {table}",
        )
    staging.add_argument("--mode", choices=("overwrite", "append"), default="overwrite")
    warehouse.add_argument(
        "--database", default="rainroute", help="catalog database of the tables"
    )
    warehouse.add_argument(
        "--location", help="folder of that database, if it has to be created"
    )
    data.add_argument(
        "--data", required=True, help="folder of the Parquet input tables"
    )
    stored.add_argument("--into", required=True, help="folder of the stored table")
    stored.add_argument(
        "--period",
        choices=("month", "day"),
        default="month",
        help="their partitions; never change it",
    )
    output.add_argument(
        "--output",
        help="new folder to write the result to as Parquet, instead of showing it",
    )
    output.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to show"
    )

    parser = _Parser(prog="rainroute", description=__doc__, fromfile_prefix_chars="@")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    etl = add_command("etl", _etl, window, staging, warehouse)
    etl.add_argument("--source", required=True, help="folder of the flight *.csv files")
    etl.add_argument(
        "--quarantine",
        required=True,
        help="folder for lines and rows that cannot be loaded",
    )
    etl.add_argument(
        "--arrival-key",
        choices=("dest", "origin"),
        default="dest",
        help="airport that gives pcpn_arr",
    )
    weather = etl.add_mutually_exclusive_group(required=True)
    weather.add_argument(
        "--service-url", help="address of the weather service's multi-station endpoint"
    )
    weather.add_argument(
        "--responses", help="Parquet table of stored weather responses"
    )
    weather.add_argument(
        "--documents",
        help="folder of *.json answers whose series begin on the first day",
    )
    etl.add_argument(
        "--answers",
        help="folder to keep the service's answers in, instead of beside the staged facts",
    )
    daily_etl = add_command("daily-etl", _daily_etl, window, warehouse)
    daily_etl.add_argument(
        "--source", required=True, help="folder in which the flight *.csv files arrive"
    )
    daily_etl.add_argument(
        "--responses", required=True, help="Parquet table of stored weather responses"
    )
    daily_etl.add_argument(
        "--staging",
        required=True,
        help="folder for the job's state, staged CSV and quarantine",
    )
    refetch = add_command("refetch", _refetch, data, window, stored)
    refetch.add_argument(
        "--service-url",
        required=True,
        help="address of the weather service's multi-station endpoint",
    )
    refetch.add_argument(
        "--answers",
        required=True,
        help="new folder to keep the requests and answers in",
    )
    add_command("consolidate", _consolidate, warehouse)
    add_command("read", _read, output).add_argument("folder")
    add_command("create-tables", _create_tables, warehouse).add_argument(
        "--drop", action="store_true", help="drop first"
    )
    add_command("load", _load, staging, warehouse)
    add_command("sql", _sql, warehouse, output).add_argument("statement")
    add_command("backfill", _backfill, data, window).add_argument(
        "--into", required=True, help="folder of the build"
    )
    add_command("daily", _daily, data, window, stored)
    stream = add_command("stream", _stream, window, stored)
    stream.add_argument(
        "--flights",
        required=True,
        help="folder in which Parquet files of flight reports arrive",
    )
    stream.add_argument(
        "--responses",
        required=True,
        help="folder in which Parquet files of weather responses arrive",
    )
    stream.add_argument(
        "--files-per-batch",
        type=int,
        default=1000,
        metavar="FILES",
        help="from each folder",
    )
    stream.add_argument(
        "--stores", type=int, help="tasks that hold the state; fixed by the first start"
    )
    stream.add_argument(
        "--follow", action="store_true", help="keep waiting for new files"
    )
    query = add_command("query", _query, data, output)
    query.add_argument("name", choices=catalog.queries(), metavar="NAME")
    for option, default in zip(("--start", "--end"), WINDOW_SETTINGS.values()):
        query.add_argument(
            option, type=date.fromisoformat, help=f"instead of {default}"
        )
    add_command("list", _list)
    return parser
