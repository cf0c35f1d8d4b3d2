"""Stage tables as directories of headerless CSV, which any warehouse can bulk-load by column position."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainroute.functions.columns import first_matching_label
from rainroute.operators.relational import empty_table
from rainroute.runtime import files
from rainroute.runtime.scratch import persisted
from rainroute.schemas import WAREHOUSE, Schema, to_ddl, max_length, varchar_to_string

log = logging.getLogger(__name__)

WriteMode = Literal["overwrite", "append"]

# Standard CSV: embedded quotes are doubled and whitespace is preserved. Spark's defaults differ on both.
_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Strings may contain line breaks, so staged files are not splittable. This limit keeps each one small.
_ROWS_PER_FILE = 2_000_000


@dataclass(frozen=True)
class StagedTable:
    """The result of staging one table in one run. ``paths`` covers only the rows written by that run."""

    table: str
    paths: Sequence[str]
    rows: int
    set_aside: int

    @property
    def status(self) -> str:
        return "staged" if self.rows else "empty"


def stage_table(
    table: str,
    rows: DataFrame,
    folder: str,
    mode: WriteMode = "overwrite",
    quarantine: str | None = None,
) -> StagedTable:
    """Write a star schema table to ``folder``. If there are no rows to stage, existing files are left untouched.

    If ``quarantine`` is set, rows the warehouse would reject are written there instead, with the invalid column's name.
    """
    spark = rows.sparkSession
    schema = WAREHOUSE[table]
    invalid_column = (
        first_invalid_column(schema) if quarantine else F.lit(None).cast("string")
    )
    with persisted(
        rows.select(*schema, invalid_column.alias("misfit_column"))
    ) as validated:
        total_count, invalid_count = validated.agg(
            F.count("*"), F.count("misfit_column")
        ).first()
        is_valid = F.col("misfit_column").isNull()
        if invalid_count:
            log.warning(
                "%s: %d rows misfit the table and go to %s",
                table,
                invalid_count,
                quarantine,
            )
        if invalid_count or (quarantine and files.exists(spark, quarantine)):
            validated.filter(~is_valid).write.parquet(quarantine, mode=mode)
        if total_count == invalid_count:
            log.warning("%s: no rows, nothing staged", table)
            return StagedTable(table, (), 0, invalid_count)
        existing_files = (
            set(files.list_names(spark, folder)) if mode == "append" else set()
        )
        validated.filter(is_valid).select(*schema).write.options(
            maxRecordsPerFile=_ROWS_PER_FILE, **_CSV_OPTIONS
        ).csv(folder, mode)
    paths = (
        [
            f"{folder}/{name}"
            for name in files.list_names(spark, folder)
            if name not in existing_files
        ]
        if existing_files
        else None
    )
    log.info("%s: %d rows staged in %s", table, total_count - invalid_count, folder)
    return StagedTable(
        table, paths or [folder], total_count - invalid_count, invalid_count
    )


def read_staged(spark: SparkSession, paths: Sequence[str], schema: Schema) -> DataFrame:
    """Read staged files, applying the schema by column position. A malformed record fails the read."""
    if not paths:
        return empty_table(spark, varchar_to_string(schema))
    reader = spark.read.schema(to_ddl(varchar_to_string(schema))).options(
        multiLine=True, mode="FAILFAST", **_CSV_OPTIONS
    )
    return reader.csv(list(paths))


def conform_to_schema(rows: DataFrame, schema: Schema) -> DataFrame:
    """Cast valid rows to the schema's types and replace empty strings with null, as a staging round trip would."""
    return rows.select(
        *(
            (
                F.nullif(F.col(name), F.lit(""))
                if sql_type == "string"
                else F.col(name).cast(sql_type)
            ).alias(name)
            for name, sql_type in varchar_to_string(schema).items()
        )
    )


def validate_rows(table: str, rows: DataFrame) -> None:
    """Read every field, and raise if the warehouse table would reject a row."""
    invalid_column, *_ = rows.agg(
        F.min(first_invalid_column(WAREHOUSE[table])), *map(F.count, rows.columns)
    ).first()
    if invalid_column:
        raise ValueError(f"A value does not fit {table}.{invalid_column}")


def first_invalid_column(schema: Schema) -> Column:
    """Return the name of the first column whose value is too long or out of range, or null if the row is valid."""
    violations = {}
    for name, sql_type in schema.items():
        value = F.col(name)
        if limit := max_length(sql_type):
            violations[name] = F.length(value) > limit
        elif sql_type == "int":
            violations[name] = value.isNotNull() & value.try_cast("int").isNull()
        elif sql_type == "float":
            violations[name] = (F.abs(value.cast("float")) == float("inf")) & (
                F.abs(value) != float("inf")
            )
    return first_matching_label(violations)
