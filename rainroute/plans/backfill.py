"""Backfill the star schema over a long date window in batches of one calendar month."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainroute import schemas
from rainroute.date_window import DateWindow
from rainroute.functions.dates import month_start
from rainroute.operators.cleaning import deduplicate, usable_flights, filter_to_window
from rainroute.operators.dimensions import (
    airport_codes,
    build_airport_dimension,
    merge_schedules,
)
from rainroute.operators.facts import aggregate_route_day_metrics
from rainroute.operators.relational import distinct_projection
from rainroute.plans.star import assemble_star
from rainroute.runtime.concurrency import run_concurrently
from rainroute.runtime.scratch import land, temporary_folder
from rainroute.storage.ledger import CompletionLedger

log = logging.getLogger(__name__)

_BATCH_SCHEMAS = {
    "flights": schemas.SCHEDULE,
    "dates": schemas.CALENDAR_DAY,
    "airports": schemas.AIRPORT,
    "final_dataset": schemas.FACT,
}
_MERGED_SCHEMAS = {
    "flights": {**schemas.SCHEDULE, "batches": "int"},
    "airports": schemas.AIRPORT,
}


class Backfill:
    """A backfill of the Parquet tables at ``folder/<table>`` that can be interrupted at any point and resumed.

    Each month overwrites its own partition of each table and is marked complete once all four are written. Dates and
    facts need no merging. Schedules and airports recur across months, so they are merged in a single final pass to
    avoid rewriting the growing dimensions for every month.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window: DateWindow,
        months_at_once: int = 3,
    ):
        self._spark = spark
        self._folder = folder
        self._window = window
        self._months_at_once = months_at_once
        self._ledger = CompletionLedger(spark, f"{folder}/finished")

    def pending(self) -> list[DateWindow]:
        completed = self._ledger.finished()
        return [month for month in self._window.months() if str(month) not in completed]

    def run(
        self,
        flight_records: DataFrame,
        observations: DataFrame,
        on_written: Callable[[DateWindow, str], None] = lambda month, table: None,
    ) -> None:
        """Build pending months, then merge the dimensions. ``on_written`` is called after each monthly table write."""
        if months := self.pending():
            with temporary_folder(self._spark, "backfill") as temp_dir:
                pending_window = DateWindow(months[0].start, months[-1].end)
                inputs = self._split_by_month(
                    flight_records, observations, pending_window, temp_dir
                )
                tasks = [
                    partial(self._build_month, month, *inputs, on_written)
                    for month in months
                ]
                for start in range(0, len(tasks), self._months_at_once):
                    run_concurrently(
                        self._spark, tasks[start : start + self._months_at_once]
                    )
        self._merge_dimensions()

    def read(self, table: str) -> DataFrame:
        """Read a table of the completed backfill. ``flights`` also includes the number of months per schedule."""
        if table in _MERGED_SCHEMAS:
            return self._spark.read.schema(
                schemas.to_ddl(_MERGED_SCHEMAS[table])
            ).parquet(f"{self._folder}/{table}")
        return self._read_batches(table)

    def _split_by_month(
        self,
        flight_records: DataFrame,
        observations: DataFrame,
        window: DateWindow,
        temp_dir: str,
    ) -> list[DataFrame]:
        """Partition each input by month in one pass, so a batch reads only its own files. Flights are not shuffled."""
        flights = usable_flights(flight_records, window).withColumn(
            "_month", month_start("fl_date")
        )
        observations = filter_to_window(observations, window, "date").withColumn(
            "_month", month_start("date")
        )
        inputs = {
            "flights": flights,
            "observations": observations.hint("rebalance", "_month"),
        }
        tasks = (
            partial(land, df, f"{temp_dir}/{name}", "_month")
            for name, df in inputs.items()
        )
        return run_concurrently(self._spark, tasks)

    def _build_month(
        self,
        month: DateWindow,
        flights: DataFrame,
        observations: DataFrame,
        on_written: Callable[[DateWindow, str], None],
    ) -> None:
        in_month = F.col("_month") == month.start.replace(day=1)
        flights = flights.filter(in_month).drop("_month")
        observations = observations.filter(in_month)
        # An airport may only have flights in other months, so defer filtering by airport code until the merge.
        airport_metadata = distinct_projection(observations, list(schemas.AIRPORT))
        star = {
            **assemble_star(
                flights, aggregate_route_day_metrics(deduplicate(flights)), observations
            ),
            "airports": airport_metadata,
        }

        def write_table(table: str) -> None:
            star[table].write.parquet(
                self._batch_folder(table, month), mode="overwrite"
            )
            on_written(month, table)

        run_concurrently(self._spark, (partial(write_table, table) for table in star))
        self._ledger.record(str(month))
        log.info("Finished %s", month)

    def _merge_dimensions(self) -> None:
        schedules = self._read_batches("flights")
        merged = {
            "flights": merge_schedules(
                schedules, F.count("*").cast("int").alias("batches")
            ),
            "airports": build_airport_dimension(
                self._read_batches("airports"), airport_codes(schedules)
            ),
        }
        tasks = (
            partial(df.write.parquet, f"{self._folder}/{name}", "overwrite")
            for name, df in merged.items()
        )
        run_concurrently(self._spark, tasks)

    def _read_batches(self, table: str) -> DataFrame:
        paths = (self._batch_folder(table, month) for month in self._window.months())
        return self._spark.read.schema(schemas.to_ddl(_BATCH_SCHEMAS[table])).parquet(
            *paths
        )

    def _batch_folder(self, table: str, month: DateWindow) -> str:
        root = f"{self._folder}/unmerged" if table in _MERGED_SCHEMAS else self._folder
        return f"{root}/{table}/batch={month.start:%Y%m}"
