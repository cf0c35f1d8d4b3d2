"""Helpers for comparing query results against DuckDB and against each other."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from rainroute import expected_sql

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(folder: str, statement: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection.sql(statement)


def expected_records(folder: str, name: str) -> list[dict]:
    """Run the named reference SQL statement and return its rows as input for a brute-force check."""
    return run_sql(folder, expected_sql.statement(name)).to_arrow_table().to_pylist()


def assert_matches_sql(actual: DataFrame, folder: str, statement: str) -> None:
    """Assert that ``actual`` has the same columns, types and rows as the DuckDB result, ignoring row order."""
    expected = run_sql(folder, statement)
    expected_dtypes = [
        (name, _to_spark_type(str(dtype)))
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert (
        actual.dtypes == expected_dtypes
    ), f"found {actual.dtypes}, expected {expected_dtypes}"
    actual_table = (
        duckdb.connect().from_arrow(actual.toArrow()).order("ALL").to_arrow_table()
    )
    expected_table = expected.order("ALL").to_arrow_table()
    if not actual_table.equals(expected_table):
        assert_same_rows(_to_tuples(actual_table), _to_tuples(expected_table))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = _to_tuples(rows.toArrow())
    return sorted(map(tuple, rows), key=lambda row: [_sort_key(value) for value in row])


def _to_tuples(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, list):
        return (1, [_sort_key(item) for item in value])
    return (2,) if value != value else (1, value)


def _is_close(found, wanted) -> bool:
    if isinstance(found, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted


def _to_spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_to_spark_type(duckdb_type[:-2])}>"
    return _SPARK_TYPES.get(duckdb_type, duckdb_type.lower())


def count_shuffled_rows(spark, action) -> int:
    """Run ``action`` and return the number of shuffle records written."""
    jvm_context = spark.sparkContext._jsc.sc()
    status_store = jvm_context.statusStore()

    def get_latest_stage_id() -> int:
        spark.range(1).collect()
        jvm_context.listenerBus().waitUntilEmpty()
        return status_store.jobsList(None).head().stageIds().head()

    start_stage_id = get_latest_stage_id()
    action()
    # Spark quickly evicts skipped stages from the status store.
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(start_stage_id, get_latest_stage_id()),
    )
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )
