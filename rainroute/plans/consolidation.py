"""Remove the duplicates that append-mode loads have left in a warehouse."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainroute.operators.dimensions import merge_schedules
from rainroute.operators.relational import null_safe_join
from rainroute.plans.star import StarSchema
from rainroute.runtime.concurrency import run_concurrently
from rainroute.schemas import ROUTE_DAY, WAREHOUSE
from rainroute.storage.warehouse import Warehouse


def consolidate(warehouse: Warehouse) -> StarSchema:
    """Merge the dimensions and keep the distinct fact rows from the latest run of each route-day.

    Returns the consolidated rows of each table, with the original size of each row's group in ``group_rows``. The
    operation is idempotent and loses no data if interrupted.
    """
    if not warehouse.by_run:
        raise ValueError(
            "Only a warehouse that is partitioned by run knows which load is the latest"
        )
    warehouse.create_tables()
    tasks = (
        partial(
            warehouse.rewrite, table, _consolidate_table(table, warehouse.read(table))
        )
        for table in WAREHOUSE
    )
    return dict(zip(WAREHOUSE, run_concurrently(warehouse.spark, tasks)))


def _consolidate_table(table: str, df: DataFrame) -> DataFrame:
    latest_run = F.max("run_id").alias("run_id")
    row_count = F.count("*").alias("group_rows")
    if table == "flights":
        return merge_schedules(df, latest_run, row_count)
    if table != "final_dataset":
        return df.groupBy(*WAREHOUSE[table]).agg(latest_run, row_count)
    return null_safe_join(
        df.distinct(),
        df.groupBy(*ROUTE_DAY).agg(latest_run, row_count),
        [*ROUTE_DAY, "run_id"],
    )
