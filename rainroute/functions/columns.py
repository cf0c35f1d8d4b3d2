"""Helpers for working with several columns at once."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, handling dots, spaces and backticks."""
    return "`{}`".format(name.replace("`", "``"))


def sql_string_literal(value: str) -> str:
    return "'{}'".format(value.replace("\\", "\\\\").replace("'", "\\'"))


def column(name: str) -> Column:
    """Reference a top-level column by its literal name."""
    return F.expr(quoted(name))


def alias_expressions(expressions: Mapping[str, str]) -> list[Column]:
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [value.alias(name) for name, value in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none is true."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items())
    )


def explode_records(*records: Mapping[str, object]) -> Column:
    """Explode each input row into one row per record. Record values may be columns or literals."""
    structs = (
        F.named_struct(*(F.lit(part) for field in record.items() for part in field))
        for record in records
    )
    return F.inline(F.array(*structs))


def row_hash(column_names: Iterable[str], seed: int = 0) -> Column:
    """Compute a null-aware 64-bit row hash. Plain ``xxhash64`` skips nulls, so (null, 1) and (1, null) collide."""
    hash_args = ", ".join(
        f"{name}, {name} IS NULL" for name in map(quoted, column_names)
    )
    return F.expr(f"xxhash64({seed:d}L, {hash_args})")


def deterministic_rand(column_names: Iterable[str], seed: int) -> Column:
    """Derive a uniform value in [0, 1) from the row hash, so task retries produce the same result."""
    return F.shiftrightunsigned(row_hash(column_names, seed), 11) / float(2**53)
