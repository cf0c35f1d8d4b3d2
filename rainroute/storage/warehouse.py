"""Manage the star schema as typed tables in the Spark catalog."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property, reduce
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainroute.functions.columns import quoted, explode_records, sql_string_literal
from rainroute.operators.relational import empty_table
from rainroute.runtime import files
from rainroute.runtime.scratch import new_scratch_path
from rainroute.schemas import WAREHOUSE, Schema, to_ddl, varchar_to_string
from rainroute.storage.staging import StagedTable, WriteMode, read_staged


@dataclass(frozen=True)
class Warehouse:
    """The four star schema tables in one catalog database.

    ``location`` sets the storage path if the database does not exist yet. With ``by_run``, every table is partitioned
    by an additional ``run_id`` column.
    """

    spark: SparkSession
    database: str
    location: str | None = None
    by_run: bool = False

    @classmethod
    def in_scratch(cls, spark: SparkSession, by_run: bool = False) -> Warehouse:
        """Return a uniquely named warehouse in the shared scratch directory."""
        return cls(
            spark,
            f"rainroute_{uuid4().hex}",
            new_scratch_path(spark, "warehouse"),
            by_run,
        )

    def create_tables(self, tables: Iterable[str] = WAREHOUSE) -> None:
        """Create any missing tables. The tables reject strings that exceed their column's length limit.

        Without a metastore, table definitions are lost when the session ends. The warehouse therefore writes ownership
        markers next to the tables and re-registers the directories it owns. It raises if a table's directory already
        contains data that it does not own.
        """
        location_clause = (
            f"LOCATION {sql_string_literal(files.qualify_path(self.spark, self.location))}"
            if self.location
            else ""
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)} {location_clause}"
        )
        for table in tables:
            if not self.spark.catalog.tableExists(self._name(table)):
                self._create(table)
            self._finish_rewrite(table)

    def drop_tables(self, tables: Iterable[str] = WAREHOUSE) -> None:
        """Drop existing tables and their data, regardless of which process created them.

        Dropping a re-registered (external) table would leave its data behind, so it is truncated first. An unowned
        directory that merely shares a table's name is left untouched.
        """
        self.create_tables(())
        for table in tables:
            if self._is(table, "owned"):
                self.create_tables([table])
                self.rewrite(table, empty_table(self.spark, self._columns(table)))
            self.spark.sql(f"DROP TABLE IF EXISTS {self._name(table)}")
            if not files.exists(self.spark, f"{self._root}/{table}"):
                self._mark(table, "owned", False)

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self._name(table))

    def insert(self, table: str, df: DataFrame, mode: WriteMode = "append") -> None:
        """Insert rows by column position in a single commit. A failed append leaves no partial data."""
        df.write.insertInto(self._name(table), overwrite=mode == "overwrite")

    def rewrite(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df``, which may be derived from it, and return the new rows with any extra columns.

        The rows are saved next to the table first. If the job stops after that, ``create_tables`` completes the rewrite.
        """
        df.write.parquet(self._own_file(table, "next"), mode="overwrite")
        self._mark(table, "rewriting", True)
        self._finish_rewrite(table)
        return self.spark.read.parquet(self._own_file(table, "next"))

    def load(self, staged: StagedTable, mode: WriteMode) -> None:
        """Load the rows staged by one run. If nothing was staged, the table is unchanged."""
        if staged.rows:
            self.insert(
                staged.table,
                read_staged(self.spark, staged.paths, WAREHOUSE[staged.table]),
                mode,
            )

    def replace_run(self, table: str, run_id: int, df: DataFrame) -> None:
        """Overwrite the run's partition with ``df``, replacing any earlier attempt's rows. Requires ``by_run``."""
        statement = f"INSERT OVERWRITE {self._name(table)} PARTITION (run_id = {int(run_id)}) SELECT * FROM {{rows}}"
        self.spark.sql(statement, rows=df)

    def describe(self) -> DataFrame:
        """Return the catalog metadata and non-null count of every column."""
        return reduce(DataFrame.union, map(self._describe_table, WAREHOUSE))

    def _describe_table(self, table: str) -> DataFrame:
        df = self.read(table)
        column_metadata = self.spark.sql(f"DESCRIBE TABLE {self._name(table)}").take(
            len(df.columns)
        )
        records = (
            {
                "column_name": name,
                "position": position,
                "data_type": data_type,
                "filled_rows": F.col(name),
            }
            for position, (name, data_type, _) in enumerate(column_metadata, start=1)
        )
        non_null_counts = df.agg(*(F.count(name).alias(name) for name in df.columns))
        return non_null_counts.select(
            F.lit(table).alias("table_name"), explode_records(*records)
        )

    def _create(self, table: str) -> None:
        table_dir = f"{self._root}/{table}"
        has_data = (
            files.exists(self.spark, table_dir)
            and files.total_bytes(self.spark, table_dir) > 0
        )
        if not self._is(table, "owned"):
            if has_data:
                raise FileExistsError(
                    f"{table_dir} holds files that this warehouse has not created"
                )
            self._mark(table, "owned", True)
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {self._name(table)} ({to_ddl(WAREHOUSE[table])}) USING parquet",
            (
                "OPTIONS (partitionOverwriteMode 'static') PARTITIONED BY (run_id bigint)"
                if self.by_run
                else ""
            ),
            (
                f"LOCATION {sql_string_literal(table_dir)}"
                if files.exists(self.spark, table_dir)
                else ""
            ),
        ]
        self.spark.sql(" ".join(clauses))
        if has_data and self.by_run:
            self.spark.catalog.recoverPartitions(self._name(table))

    def _finish_rewrite(self, table: str) -> None:
        if self._is(table, "rewriting"):
            pending_rows = self.spark.read.schema(to_ddl(self._columns(table))).parquet(
                self._own_file(table, "next")
            )
            self.insert(table, pending_rows, "overwrite")
            self._mark(table, "rewriting", False)

    def _columns(self, table: str) -> Schema:
        return {
            **varchar_to_string(WAREHOUSE[table]),
            **({"run_id": "bigint"} if self.by_run else {}),
        }

    def _is(self, table: str, marker: str) -> bool:
        return bool(files.read_text(self.spark, self._own_file(table, marker)))

    def _mark(self, table: str, marker: str, value: bool) -> None:
        files.write_text(
            self.spark, self._own_file(table, marker), "yes" if value else ""
        )

    def _own_file(self, table: str, name: str) -> str:
        return f"{self._root}/_warehouse/{table}/{name}"

    @cached_property
    def _root(self) -> str:
        return unquote(
            self.spark.catalog.getDatabase(quoted(self.database)).locationUri
        )

    def _name(self, table: str) -> str:
        return f"{quoted(self.database)}.{quoted(table)}"
