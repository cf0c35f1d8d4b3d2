"""Headerless CSV staged for loading by earlier runs, as rows of ``run_id``, ``target_table`` and ``line_text``."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainroute.functions import csv_fields
from rainroute.functions.columns import alias_expressions
from rainroute.operators.relational import with_columns_evaluated_once, empty_table
from rainroute.runtime import files
from rainroute.schemas import WAREHOUSE, Schema, to_ddl, max_length, varchar_to_string

UNKNOWN_TABLE = "unknown"

# Values that are guaranteed valid for their type. Nearly every line has only these, so one regex match accepts it.
_FAST_PATH_PATTERNS = {
    "date": r"[12]\d{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])",
    "int": r"-?\d{1,9}+",
    "float": r"-?\d{1,30}+(?:\.\d++)?+",
    "string": r'[^",]++',
}


def normalize_target_table() -> Column:
    """Map any ``target_table`` not in the warehouse to ``UNKNOWN_TABLE``. The result is safe as a directory name."""
    return F.when(
        F.col("target_table").isin(*WAREHOUSE), F.col("target_table")
    ).otherwise(UNKNOWN_TABLE)


def write_staged_runs(lines: DataFrame, staging_dir: str) -> None:
    """Write the lines partitioned by run and target table."""
    partition_columns = ["run_id", "target_table"]
    normalized = lines.withColumn("target_table", normalize_target_table()).select(
        *partition_columns, "line_text"
    )
    normalized.hint("rebalance", *partition_columns).write.partitionBy(
        *partition_columns
    ).text(staging_dir)


def read_staged_runs(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Read the lines of the files in ``staging_dir/run_id=<number>/target_table=<name>``."""
    schema = {"line_text": "string", "run_id": "bigint", "target_table": "string"}
    if files.exists(spark, staging_dir) and not files.list_names(spark, staging_dir):
        return empty_table(spark, schema)
    return spark.read.schema(to_ddl(schema)).text(staging_dir, lineSep="\n")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate lines against their target table, adding a rejection ``reason`` and the first invalid ``column_name``."""
    fields_sql = csv_fields.split_fields("line_text")
    specs_sql = _case_by_table_sql(_column_specs_sql)
    field_error_sql = f"""CASE
        WHEN text = '' THEN NULL
        WHEN length(text) > spec.max_length THEN 'too_long'
        WHEN spec.type = 'date' AND {csv_fields.parse_date("text")} IS NULL THEN 'bad_date'
        WHEN spec.type = 'int' AND {csv_fields.parse_integer("text")} IS NULL THEN 'bad_int'
        WHEN spec.type = 'float' AND {csv_fields.parse_float("text")} IS NULL THEN 'bad_float'
        END"""
    line_error_sql = f"""CASE
        WHEN {_case_by_table_sql(_matches_fast_path_sql)} THEN NULL
        WHEN {specs_sql} IS NULL THEN {_fault("'unknown_table'")}
        WHEN NOT array_size({fields_sql}) <=> array_size({specs_sql}) THEN {_fault("'field_count'")}
        ELSE get(filter(
            zip_with({fields_sql}, {specs_sql}, (text, spec) -> {_fault(field_error_sql, "spec.name")}),
            fault -> fault.reason IS NOT NULL), 0)
        END"""
    return with_columns_evaluated_once(lines, _fault=F.expr(line_error_sql)).select(
        *lines.columns, "_fault.*"
    )


def is_accepted() -> Column:
    return F.expr("reason IS NULL")


def rejected_lines(validated: DataFrame) -> DataFrame:
    return validated.filter(~is_accepted())


def with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", F.expr(csv_fields.split_fields("line_text")))


def typed_field_expressions(table: str) -> dict[str, str]:
    """Return SQL expressions, keyed by column name, that cast an accepted line's ``fields`` to the table's types."""
    return {
        name: f"try_cast({csv_fields.parse_text(f'get(fields, {index})')} AS {sql_type})"
        for index, (name, sql_type) in enumerate(
            varchar_to_string(WAREHOUSE[table]).items()
        )
    }


def parse_table_rows(lines: DataFrame, table: str, *extra_columns: str) -> DataFrame:
    """Parse the lines for ``table``, which must all be valid, into its columns followed by any ``extra_columns``."""
    return with_fields(lines.filter(F.col("target_table") == table)).select(
        *alias_expressions(typed_field_expressions(table)), *extra_columns
    )


def parse_accepted_rows(
    validated: DataFrame, table: str, *extra_columns: str
) -> DataFrame:
    return parse_table_rows(validated.filter(is_accepted()), table, *extra_columns)


def _case_by_table_sql(build_sql: Callable[[Schema], str]) -> str:
    cases = " ".join(
        f"WHEN '{table}' THEN {build_sql(schema)}"
        for table, schema in WAREHOUSE.items()
    )
    return f"CASE target_table {cases} END"


def _matches_fast_path_sql(schema: Schema) -> str:
    patterns = (
        _FAST_PATH_PATTERNS.get(sql_type) or f'[^",]{{1,{max_length(sql_type)}}}+'
        for sql_type in schema.values()
    )
    return csv_fields.matches(
        "line_text", ",".join(f"(?:{pattern})?+" for pattern in patterns)
    )


def _column_specs_sql(schema: Schema) -> str:
    specs = (
        f"struct('{name}' AS name, '{sql_type}' AS type, int({max_length(sql_type) or 'NULL'}) AS max_length)"
        for name, sql_type in schema.items()
    )
    return f"array({', '.join(specs)})"


def _fault(reason_sql: str, column_name_sql: str = "string(NULL)") -> str:
    return f"named_struct('reason', {reason_sql}, 'column_name', {column_name_sql})"
