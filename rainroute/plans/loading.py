"""Load lines staged by earlier runs. A *load unit* consists of one run's lines for one table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainroute.functions.columns import (
    first_matching_label,
    alias_columns,
    explode_records,
)
from rainroute.runtime.concurrency import run_concurrently
from rainroute.runtime.scratch import (
    broadcast_if_small,
    checkpoint,
    land,
    temporary_folder,
)
from rainroute.schemas import WAREHOUSE
from rainroute.sources.staged_lines import (
    UNKNOWN_TABLE,
    parse_accepted_rows,
    validate_lines,
    is_accepted,
    normalize_target_table,
    rejected_lines,
    parse_table_rows,
)
from rainroute.storage.ledger import CompletionLedger
from rainroute.storage.warehouse import Warehouse

_LOAD_UNIT_KEY = ("run_id", "table")


def load_accepted_lines(validated_df: DataFrame, warehouse: Warehouse) -> None:
    """Append each line that passed validation to its target table."""
    extra_columns = ["run_id"] if warehouse.by_run else []
    actions = (
        partial(
            warehouse.insert,
            table,
            parse_accepted_rows(validated_df, table, *extra_columns),
        )
        for table in WAREHOUSE
    )
    run_concurrently(warehouse.spark, actions)


def load_all_or_nothing(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append each load unit atomically and return the load status per run and table.

    A single invalid line fails its unit, and the run's remaining tables are skipped. All lines are validated before
    writing, so each table loads the valid units in a single commit, regardless of the number of runs.
    """
    statuses = checkpoint(compute_load_statuses(validate_lines(lines)))
    loadable_units = statuses.filter(F.col("status") == "loaded").select(
        "run_id", "target_table"
    )
    loadable_lines = lines.join(
        broadcast_if_small(loadable_units), loadable_units.columns, "left_semi"
    )
    for table in WAREHOUSE:
        warehouse.insert(table, parse_table_rows(loadable_lines, table))
    return statuses


def compute_load_statuses(validated_df: DataFrame) -> DataFrame:
    """Return one row per run and table, with a ``status`` of ``skipped``, ``absent``, ``failed`` or ``loaded``."""
    counts = {}
    for table in WAREHOUSE:
        counts[f"{table}_lines"] = F.count_if(F.col("target_table") == table)
        counts[f"{table}_bad"] = F.count_if(
            (F.col("target_table") == table) & ~is_accepted()
        )
    records = (
        {
            "turn": load_order,
            "target_table": table,
            "lines": F.col(f"{table}_lines"),
            "bad": F.col(f"{table}_bad"),
        }
        for load_order, table in enumerate(WAREHOUSE)
    )
    units = (
        validated_df.groupBy("run_id")
        .agg(*alias_columns(counts))
        .select("run_id", explode_records(*records))
    )
    prior_bad_lines = F.sum("bad").over(
        Window.partitionBy("run_id").orderBy("turn")
    ) - F.col("bad")
    status = first_matching_label(
        {
            "skipped": prior_bad_lines > 0,
            "absent": F.col("lines") == 0,
            "failed": F.col("bad") > 0,
            "loaded": F.lit(True),
        }
    )
    return units.withColumn("status", status).select(
        "run_id",
        "target_table",
        "status",
        F.col("lines").alias("staged_lines"),
        F.col("bad").alias("bad_lines"),
        F.when(F.col("status") == "loaded", F.col("lines"))
        .otherwise(0)
        .alias("loaded_rows"),
    )


@dataclass(frozen=True)
class LoadUnit:
    run_id: int
    table: str
    bad_lines: int

    def __str__(self) -> str:
        return f"run{self.run_id}-{self.table}"


class ResumableLoad:
    """A load that quarantines invalid lines and can resume after an interruption at any point.

    Each unit overwrites its own table partition and quarantine folder before it is marked complete. Retrying an
    incomplete unit is therefore idempotent: it replaces any partial output from the previous attempt.
    """

    def __init__(self, warehouse: Warehouse, folder: str):
        if not warehouse.by_run:
            raise ValueError(
                "A resumable load needs a warehouse that is partitioned by run"
            )
        self.warehouse = warehouse
        self.quarantine = f"{folder}/quarantine"
        self._ledger = CompletionLedger(warehouse.spark, f"{folder}/finished")

    def run(
        self,
        lines: DataFrame,
        on_written: Callable[[LoadUnit], None] = lambda unit: None,
    ) -> list[LoadUnit]:
        """Load and return the pending units.

        ``on_written`` is called for each unit after its rows are written and before it is marked complete.
        """
        spark = self.warehouse.spark
        self.warehouse.create_tables()
        table = normalize_target_table()
        unit_name = F.concat(
            F.lit("run"), F.col("run_id").cast("string"), F.lit("-"), table
        )
        completed_units = broadcast_if_small(checkpoint(self._ledger.table()))
        pending_lines = lines.join(
            completed_units, unit_name == F.col("unit"), "left_anti"
        ).withColumn("table", table)
        if pending_lines.isEmpty():
            return []
        with temporary_folder(spark, "load") as scratch_dir:
            # Partition by unit so that each unit scans only its own lines.
            validated_df = land(
                validate_lines(pending_lines).hint("rebalance", *_LOAD_UNIT_KEY),
                f"{scratch_dir}/lines",
                *_LOAD_UNIT_KEY,
            )
            bad_line_counts = (
                validated_df.groupBy(*_LOAD_UNIT_KEY).agg(F.count("reason")).collect()
            )
            units = [LoadUnit(*row) for row in sorted(bad_line_counts)]
            units_by_table = (
                [unit for unit in units if unit.table == name]
                for name in (*WAREHOUSE, UNKNOWN_TABLE)
            )
            run_concurrently(
                spark,
                (
                    partial(self._load_in_turn, validated_df, table_units, on_written)
                    for table_units in units_by_table
                ),
            )
        return units

    def _load_in_turn(
        self,
        validated_df: DataFrame,
        units: Sequence[LoadUnit],
        on_written: Callable[[LoadUnit], None],
    ) -> None:
        """Load one table's units sequentially, as its commits must not overlap. Other tables may load concurrently."""
        for unit in units:
            lines = validated_df.filter(
                (F.col("run_id") == unit.run_id) & (F.col("table") == unit.table)
            )
            if unit.table in WAREHOUSE:
                self.warehouse.replace_run(
                    unit.table, unit.run_id, parse_accepted_rows(lines, unit.table)
                )
            on_written(unit)
            if unit.bad_lines:
                folder = f"{self.quarantine}/run_id={unit.run_id}/table={unit.table}"
                rejected_lines(lines).drop(*_LOAD_UNIT_KEY).write.parquet(
                    folder, mode="overwrite"
                )
            self._ledger.record(str(unit))
