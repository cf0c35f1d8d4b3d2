"""Daily incremental ETL that updates the four warehouse tables from new flight files and weather responses."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainroute.date_window import DateWindow
from rainroute.functions.dates import month_number
from rainroute.operators.cleaning import deduplicate, usable_flights, filter_to_window
from rainroute.operators.dimensions import (
    airport_codes,
    build_airport_dimension,
    build_date_dimension,
    merge_schedules,
    build_schedule_dimension,
)
from rainroute.operators.facts import aggregate_route_day_metrics, route_day_weather
from rainroute.operators.relational import (
    empty_table,
    null_safe_join,
    split_by_bloom_filter_on_columns,
)
from rainroute.operators.weather import (
    airport_readings,
    daily_precipitation,
    newest_readings,
)
from rainroute.plans.star import StagingPaths
from rainroute.runtime.concurrency import run_concurrently
from rainroute.runtime.scratch import land, temporary_folder
from rainroute.schemas import CSV_FLIGHT, SCHEDULE_KEY, WAREHOUSE
from rainroute.sources.flight_csv import ingest_flight_csv, list_flight_files
from rainroute.sources.station_json import (
    extract_stations,
    filter_responses_for_window,
    filter_new_responses,
)
from rainroute.storage import tables
from rainroute.storage.staging import (
    StagedTable,
    conform_to_schema,
    first_invalid_column,
    read_staged,
    stage_table,
)
from rainroute.storage.stored_table import StoredTable
from rainroute.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _ChangeSet:
    added: StagedTable
    removed: DataFrame


class DailyEtl:
    """Incremental ETL where each run leaves the warehouse identical to a full load of all input received so far.

    A run parses only new files and responses, and recomputes only the affected days and months. It stages the diff
    against the warehouse in ``staging/run=<number>``. Every step is idempotent and inputs are marked as processed
    last, so an interrupted run can simply be restarted. The window must not change between runs, and files must be
    fully written when they appear in the source directory.
    """

    def __init__(
        self, source: str, staging: str, warehouse: Warehouse, window: DateWindow
    ):
        self._spark = warehouse.spark
        self._warehouse = warehouse
        self._window = window
        self._source, self._staging = source, staging
        spark = warehouse.spark
        state_dir = f"{staging}/state"
        intake_schema = {"file_name": "string", "request_id": "bigint", "run_no": "int"}
        self._intake = StoredTable(
            spark,
            f"{state_dir}/intake",
            intake_schema,
            tuple(intake_schema),
            F.col("run_no"),
        )
        self._flights = tables.dated_table(
            spark, f"{state_dir}/flights", CSV_FLIGHT, tuple(CSV_FLIGHT)
        )
        self._route_days = tables.route_day_table(spark, f"{state_dir}/route_days")
        self._readings = tables.reading_table(
            spark, f"{state_dir}/readings", described=True
        )

    def destinations(self, run_no: int) -> StagingPaths:
        return StagingPaths.all_in(f"{self._staging}/run={run_no}")

    def quarantine(self, run_no: int) -> str:
        """Return the run's quarantine path, which has a ``lines`` subdirectory and one per table with rejected rows."""
        return f"{self._staging}/run={run_no}/quarantine"

    def run(self, responses: DataFrame) -> list[StagedTable]:
        """Ingest unprocessed flight files and stored ``responses``, and return the staging result for each table."""
        self._warehouse.create_tables()
        processed_inputs = self._intake.read()
        run_no = len(self._intake.partitions()) + 1
        processed_files = {
            row.file_name
            for row in processed_inputs.select("file_name").dropna().collect()
        }
        new_files = [
            name
            for name in list_flight_files(self._spark, self._source)
            if name not in processed_files
        ]
        responses = filter_new_responses(
            filter_responses_for_window(responses, self._window), processed_inputs
        )
        if not new_files and responses.isEmpty():
            log.info("Nothing to add: all files and responses have been taken in")
            return []
        with temporary_folder(self._spark, "daily") as temp_dir:
            tasks = [
                partial(self._add_flights, new_files, run_no, temp_dir),
                partial(self._add_weather, responses),
            ]
            flights, weather_months = run_concurrently(self._spark, tasks)
            updates = self._renewals(
                flights,
                {*self._flights.partitions_of(flights), *weather_months},
                temp_dir,
            )
            tasks = [
                partial(self._stage, table, *updates[table], run_no, temp_dir)
                for table in WAREHOUSE
            ]
            changes = run_concurrently(self._spark, tasks)
            for change in changes:
                self._merge(change)
        files_df = self._spark.range(1).select(
            F.explode(F.lit(new_files).cast("array<string>")).alias("file_name")
        )
        new_inputs = files_df.unionByName(
            responses.select("request_id"), allowMissingColumns=True
        )
        self._intake.append(new_inputs.withColumn("run_no", F.lit(run_no)))
        return [change.added for change in changes]

    def _add_flights(
        self, file_names: list[str], run_no: int, temp_dir: str
    ) -> DataFrame:
        """Append and return the files' flights, recomputing metrics for their dates. Duplicates are dropped on read."""
        if not file_names:
            return empty_table(self._spark, CSV_FLIGHT)
        quarantine_dir = f"{self.quarantine(run_no)}/lines"
        records = ingest_flight_csv(
            self._spark,
            self._source,
            f"{temp_dir}/reports",
            quarantine_dir,
            names=file_names,
        )
        flights = usable_flights(records.drop("file_name"), self._window)
        dates = sorted(
            row.fl_date for row in flights.select("fl_date").distinct().collect()
        )
        self._flights.append(flights)
        affected_flights = self._flights.read(
            self._flights.partitions_of(flights)
        ).filter(F.col("fl_date").isin(dates))
        self._route_days.upsert(
            aggregate_route_day_metrics(deduplicate(affected_flights))
        )
        return flights

    def _add_weather(self, responses: DataFrame) -> list[int]:
        readings = filter_to_window(
            airport_readings(extract_stations(responses)), self._window, "date"
        )
        return self._readings.merge(readings, newest_readings)

    def _renewals(
        self, flights: DataFrame, months: Collection[int], temp_dir: str
    ) -> dict[str, tuple[DataFrame, DataFrame]]:
        """Return, for each table, the existing rows that this run may change and their replacements."""
        existing = {table: self._warehouse.read(table) for table in WAREHOUSE}
        schedules = land(build_schedule_dimension(flights), f"{temp_dir}/schedules")
        dates = build_date_dimension(flights)
        matched_schedules = null_safe_join(
            existing["flights"],
            schedules.select(*SCHEDULE_KEY),
            SCHEDULE_KEY,
            "left_semi",
        )
        matched_schedules = land(matched_schedules, f"{temp_dir}/known_schedules")
        airports = build_airport_dimension(
            self._readings.read(), airport_codes(self._route_days.read())
        )
        facts = route_day_weather(
            self._route_days.read(months),
            daily_precipitation(self._readings.read(months)),
        )
        return {
            "flights": (
                matched_schedules,
                merge_schedules(matched_schedules.union(schedules)),
            ),
            "dates": (existing["dates"].join(dates, "fl_date", "left_semi"), dates),
            "airports": (existing["airports"], airports),
            "final_dataset": (
                existing["final_dataset"].filter(month_number("fl_date").isin(*months)),
                facts,
            ),
        }

    def _stage(
        self,
        table: str,
        existing: DataFrame,
        desired: DataFrame,
        run_no: int,
        temp_dir: str,
    ) -> _ChangeSet:
        schema = WAREHOUSE[table]
        checked = land(
            desired.withColumn("misfit_column", first_invalid_column(schema)),
            f"{temp_dir}/{table}/wanted",
        )
        invalid_df = checked.filter("misfit_column IS NOT NULL")
        valid_df = checked.filter("misfit_column IS NULL")
        if invalid_count := invalid_df.count():
            invalid_df.write.parquet(
                f"{self.quarantine(run_no)}/{table}", mode="overwrite"
            )
        inserts, deletes = _diff_rows(
            conform_to_schema(valid_df, schema),
            existing,
            f"{temp_dir}/{table}/differences",
        )
        staged = stage_table(table, inserts, self.destinations(run_no).folder(table))
        return _ChangeSet(
            StagedTable(table, staged.paths, staged.rows, invalid_count), deletes
        )

    def _merge(self, change: _ChangeSet) -> None:
        """Append an insert-only change set. Rewrite the table only if existing rows are updated or deleted."""
        table = change.added.table
        if change.removed.isEmpty():
            self._warehouse.load(change.added, "append")
        else:
            added = read_staged(self._spark, change.added.paths, WAREHOUSE[table])
            candidates, unaffected = split_by_bloom_filter_on_columns(
                self._warehouse.read(table), change.removed, list(WAREHOUSE[table])
            )
            self._warehouse.rewrite(
                table,
                unaffected.union(candidates.exceptAll(change.removed)).union(added),
            )


def _diff_rows(left: DataFrame, right: DataFrame, path: str) -> list[DataFrame]:
    """Compute ``exceptAll`` in both directions with a single shuffle, materializing the result at ``path``."""
    signed = left.withColumn("surplus", F.lit(1)).union(
        right.withColumn("surplus", F.lit(-1))
    )
    net_counts = signed.groupBy(*left.columns).agg(
        F.sum("surplus").cast("int").alias("surplus")
    )
    diff = land(net_counts.filter("surplus != 0"), path)
    explode_exprs = (
        F.explode(F.array_repeat(F.lit(0), sign * F.col("surplus"))) for sign in (1, -1)
    )
    return [diff.withColumn("surplus", expr).drop("surplus") for expr in explode_exprs]
