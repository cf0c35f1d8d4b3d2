"""Jobs that read a folder of input tables and write to a new scratch location. Each returns what it stored."""

from contextlib import suppress
from dataclasses import replace
from datetime import date, timedelta
from functools import partial, reduce
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainroute.dataset import Dataset
from rainroute.date_window import DateWindow
from rainroute.functions.columns import alias_columns, explode_records
from rainroute.operators.dimensions import build_schedule_dimension
from rainroute.operators.relational import (
    null_safe_join,
    split_by_bloom_filter_on_columns,
)
from rainroute.plans import incremental
from rainroute.plans.backfill import Backfill
from rainroute.plans.consolidation import consolidate
from rainroute.plans.daily_etl import DailyEtl
from rainroute.plans.etl import EtlSettings, run_etl
from rainroute.plans.fact_store import FactStore, RainStore
from rainroute.plans.loading import (
    ResumableLoad,
    LoadUnit,
    load_accepted_lines,
    load_all_or_nothing,
)
from rainroute.plans.star import (
    StagingPaths,
    StarSchema,
    build_star,
    load_star,
    stage_star,
)
from rainroute.runtime import files
from rainroute.runtime.concurrency import run_concurrently
from rainroute.runtime.scratch import new_scratch_path, persisted
from rainroute.schemas import AIRPORT, ROUTE_DAY, SCHEDULE_KEY, WAREHOUSE
from rainroute.sources.flight_csv import SUFFIX
from rainroute.sources.line_archive import restore_files_with_headers
from rainroute.sources.staged_lines import (
    validate_lines,
    read_staged_runs,
    rejected_lines,
    write_staged_runs,
)
from rainroute.sources.station_json import extract_stations, filter_responses_for_window
from rainroute.storage.observations import read_observations, write_observations
from rainroute.storage.staging import read_staged
from rainroute.storage.warehouse import Warehouse

# A date window later than all input data, simulating a mistyped date.
FUTURE_WINDOW = DateWindow(date(2030, 1, 1), date(2030, 1, 31))


class SimulatedInterruption(Exception):
    """Raised partway through a job to test its recovery."""


# Building, staging and loading


def run_full_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Run the end-to-end ETL from archived flight files to the warehouse and return the loaded fact table."""
    dataset = Dataset(spark, folder)
    work_dir = new_scratch_path(spark, "etl")
    warehouse = Warehouse.in_scratch(spark)
    settings = EtlSettings(
        f"{work_dir}/source",
        StagingPaths.all_in(f"{work_dir}/staged"),
        f"{work_dir}/quarantine",
        dataset.window,
    )
    restore_files_with_headers(dataset.flight_csv_lines, settings.source)
    run_etl(settings, dataset.station_responses, warehouse)
    return warehouse.read("final_dataset")


def run_daily_etl(spark: SparkSession, folder: str, num_batches: int = 3) -> DataFrame:
    """Load the flight files in batches, then run with no new files. Return all rows with their first run number."""
    dataset = Dataset(spark, folder)
    work_dir = new_scratch_path(spark, "daily")
    warehouse = Warehouse.in_scratch(spark)
    job = DailyEtl(
        f"{work_dir}/source", f"{work_dir}/staging", warehouse, dataset.window
    )
    file_name = F.col("file_name")
    lines = dataset.flight_csv_lines.filter(file_name.endswith(SUFFIX))
    source_files = sorted(
        row.file_name for row in lines.select(file_name).distinct().collect()
    )
    history = {
        table: read_staged(spark, [], {**schema, "run_no": "int"})
        for table, schema in WAREHOUSE.items()
    }
    for run_no in range(1, num_batches + 2):
        if batch_files := [
            file
            for index, file in enumerate(source_files)
            if 1 + num_batches * index // len(source_files) == run_no
        ]:
            restore_files_with_headers(
                lines.filter(file_name.between(batch_files[0], batch_files[-1])),
                f"{work_dir}/source",
            )
        for staged in job.run(dataset.station_responses):
            staged_df = read_staged(
                spark, staged.paths, WAREHOUSE[staged.table]
            ).withColumn("run_no", F.lit(run_no))
            history[staged.table] = history[staged.table].union(staged_df)
    keys = {
        "flights": SCHEDULE_KEY,
        "dates": ("fl_date",),
        "airports": tuple(AIRPORT),
        "final_dataset": ROUTE_DAY,
    }
    first_runs = {
        table: history[table].groupBy(*key).agg(F.min("run_no").alias("run_no"))
        for table, key in keys.items()
    }
    return _union_tables(
        {
            table: null_safe_join(warehouse.read(table), first_runs[table], keys[table])
            for table in keys
        }
    )


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the four tables as CSV, read them back, and count their rows and null fields."""
    dataset = Dataset(spark, folder)
    staging_paths = StagingPaths.all_in(new_scratch_path(spark, "staged"))
    summaries = []
    for staged in stage_star(
        build_star(
            dataset.flight_records, dataset.observations_in_window, dataset.window
        ),
        staging_paths,
    ):
        raw_df = read_staged(
            spark, staged.paths, dict.fromkeys(WAREHOUSE[staged.table], "string")
        )
        row_count = F.count("*")
        counts = {
            "row_count": row_count,
            "null_fields": row_count * len(raw_df.columns)
            - sum(map(F.count, raw_df.columns)),
        }
        summaries.append(
            _summary_row(
                raw_df, table_name=staged.table, status=staged.status, **counts
            )
        )
    return reduce(DataFrame.union, summaries)


def publish_flight_schedules(spark: SparkSession, folder: str) -> DataFrame:
    """Stage only the schedule dimension and load it into its warehouse table."""
    work_dir = new_scratch_path(spark, "schedules")
    warehouse = Warehouse.in_scratch(spark)
    star = {"flights": build_schedule_dimension(Dataset(spark, folder).usable_flights)}
    load_star(
        stage_star(
            star, StagingPaths.all_in(work_dir), quarantine=f"{work_dir}/quarantine"
        ),
        warehouse,
    )
    return warehouse.read("flights")


def rerun_with_empty_window(spark: SparkSession, folder: str) -> DataFrame:
    """Stage and append twice, the second time for an empty window, then count the staged and loaded rows."""
    dataset = Dataset(spark, folder)
    work_dir = new_scratch_path(spark, "rerun")
    warehouse = Warehouse.in_scratch(spark)
    staging_paths = StagingPaths.all_in(work_dir)
    runs = []
    for window in (dataset.window, FUTURE_WINDOW):
        star = build_star(
            dataset.flight_records,
            Dataset(spark, folder, window).observations_in_window,
            window,
        )
        runs.append(
            stage_star(star, staging_paths, quarantine=f"{work_dir}/quarantine")
        )
        load_star(runs[-1], warehouse, "append")
    summaries = []
    for first, second in zip(*runs):
        table = first.table
        staged_folder = staging_paths.folder(first.table)
        staged_df = read_staged(
            spark,
            [staged_folder] if files.exists(spark, staged_folder) else [],
            WAREHOUSE[table],
        )
        combined_df = staged_df.select(F.lit(True).alias("staged")).union(
            warehouse.read(table).select(F.lit(False))
        )
        counts = {
            "staged_rows": F.count_if("staged"),
            "loaded_rows": F.count_if(~F.col("staged")),
        }
        statuses = {"first_status": first.status, "second_status": second.status}
        summaries.append(
            _summary_row(combined_df, table_name=table, **statuses, **counts)
        )
    return reduce(DataFrame.union, summaries)


def store_observations_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Write station observations as Parquet partitioned by year and airport, then summarize the stored data."""
    output_path = new_scratch_path(spark, "observations")
    write_observations(Dataset(spark, folder).observations, output_path)
    return (
        read_observations(spark, output_path)
        .groupBy("year", "faa")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("uid").alias("stations"),
            F.count("pcpn").alias("readings"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


# Loading previously staged data


def create_warehouse_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Drop, create and load the four tables, rerun table creation, and describe their columns."""
    warehouse = Warehouse.in_scratch(spark)
    warehouse.drop_tables()
    warehouse.create_tables()
    load_accepted_lines(
        validate_lines(Dataset(spark, folder).staged_csv_lines), warehouse
    )
    warehouse.create_tables()
    return warehouse.describe()


def rebuild_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Run load, create, drop and reload as separate jobs that share only files, and count the rows after each.

    Rejected lines are stored under the same location, in a folder the warehouse does not manage and must not modify.
    """
    location = new_scratch_path(spark, "warehouse")
    staging_dir = new_scratch_path(spark, "staged-runs")
    lines = Dataset(spark, folder).staged_csv_lines
    write_staged_runs(lines, staging_dir)
    rejected_lines(validate_lines(lines)).write.parquet(f"{location}/rejected_lines")

    def run_step(drop: bool = False, load: bool = False) -> dict[str, int]:
        warehouse = replace(Warehouse.in_scratch(spark), location=location)
        if drop:
            warehouse.drop_tables()
        warehouse.create_tables()
        if load:
            load_accepted_lines(
                validate_lines(read_staged_runs(spark, staging_dir)), warehouse
            )
        tables = {table: warehouse.read(table) for table in WAREHOUSE}
        tables["rejected_lines"] = spark.read.parquet(f"{location}/rejected_lines")
        return dict(_union_tables(tables).groupBy("table_name").count().collect())

    counts_by_step = {
        "rows_loaded": run_step(load=True),
        "rows_after_create": run_step(),
        "rows_after_drop": run_step(drop=True),
        "rows_after_reload": run_step(load=True),
    }
    records = (
        {
            "table_name": table,
            **{
                step: F.lit(counts.get(table, 0)).cast("long")
                for step, counts in counts_by_step.items()
            },
        }
        for table in (*WAREHOUSE, "rejected_lines")
    )
    return spark.range(1, numPartitions=1).select(explode_records(*records))


def consolidate_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load all staged runs, merge the dimensions, and keep the latest load per route-day. Return all rows."""
    warehouse = Warehouse.in_scratch(spark, by_run=True)
    warehouse.create_tables()
    load_accepted_lines(
        validate_lines(Dataset(spark, folder).staged_csv_lines), warehouse
    )
    return _union_tables(consolidate(warehouse))


def load_staged_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load each run's staged folders, atomically per table, and return the load statuses."""
    staging_dir = new_scratch_path(spark, "staged-runs")
    warehouse = Warehouse.in_scratch(spark)
    write_staged_runs(Dataset(spark, folder).staged_csv_lines, staging_dir)
    warehouse.create_tables()
    return load_all_or_nothing(read_staged_runs(spark, staging_dir), warehouse)


def resume_interrupted_load(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt a load halfway, resume it, and rerun it after completion. Return the loaded facts."""
    lines = Dataset(spark, folder).staged_csv_lines
    warehouse = Warehouse.in_scratch(spark, by_run=True)
    work_dir = new_scratch_path(spark, "load")
    midpoint = lines.select("run_id", "target_table").distinct().count() // 2
    write_counter = count()

    def interrupt_at_midpoint(_: LoadUnit) -> None:
        if next(write_counter) >= midpoint:
            raise SimulatedInterruption

    with suppress(SimulatedInterruption):
        ResumableLoad(warehouse, work_dir).run(lines, interrupt_at_midpoint)
    for _ in range(2):
        ResumableLoad(warehouse, work_dir).run(lines)
    return warehouse.read("final_dataset").select("run_id", *WAREHOUSE["final_dataset"])


# Batches and updates


def backfill_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the star schema by month, interrupting and resuming in the middle month. Return the merged schedules."""
    dataset = Dataset(spark, folder)
    work_dir = new_scratch_path(spark, "backfill")
    months = dataset.window.months()

    def interrupt_at_midpoint(month: DateWindow, _table: str) -> None:
        if month == months[(len(months) - 1) // 2]:
            raise SimulatedInterruption

    with suppress(SimulatedInterruption):
        Backfill(spark, work_dir, dataset.window).run(
            dataset.flight_records,
            dataset.observations_in_window,
            interrupt_at_midpoint,
        )
    resumed_backfill = Backfill(spark, work_dir, dataset.window)
    resumed_backfill.run(dataset.flight_records, dataset.observations_in_window)
    return resumed_backfill.read("flights")


def refresh_revised_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Store facts built from the earlier weather responses, apply the later responses, and return the changes."""
    dataset = Dataset(spark, folder)
    store = FactStore(spark, new_scratch_path(spark, "facts"))
    initial_batch, revision_batch = _split_station_batches(dataset)
    run_concurrently(
        spark,
        [
            partial(store.route_days.append, dataset.route_days),
            partial(store.rain.add, initial_batch),
        ],
    )
    store.renew(store.route_days.partitions())
    return store.revise_weather(revision_batch)


def _split_station_batches(dataset: Dataset) -> list[DataFrame]:
    """Split station records into those fetched before the window's last quarter and those fetched from then on."""
    is_earlier = F.col("fetched_at") < F.lit(dataset.window.last_quarter().start).cast(
        "timestamp_ntz"
    )
    return [
        extract_stations(dataset.station_responses.filter(condition))
        for condition in (is_earlier, ~is_earlier)
    ]


def _union_tables(tables: StarSchema) -> DataFrame:
    """Union the tables by column name, tagging rows with ``table_name``. Warehouse columns precede any others."""
    tagged_dfs = (
        df.withColumn("table_name", F.lit(table)) for table, df in tables.items()
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
    )
    return combined_df.select(
        *dict.fromkeys(chain(["table_name"], *WAREHOUSE.values(), combined_df.columns))
    )


def _summary_row(rows: DataFrame, **fields: Column | str) -> DataFrame:
    """Return a single row of literal labels and aggregates."""
    return rows.agg(
        *alias_columns({name: F.lit(value) for name, value in fields.items()})
    )
