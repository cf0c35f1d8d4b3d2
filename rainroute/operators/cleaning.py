"""Filtering and deduplication of raw flight records."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainroute.date_window import DateWindow
from rainroute.functions.columns import quoted
from rainroute.runtime.scratch import checkpoint
from rainroute.schemas import ROUTE_DAY


def filter_to_window(
    df: DataFrame, window: DateWindow, date_col: str = "fl_date"
) -> DataFrame:
    return df.filter(window.contains(date_col))


def drop_null_keys(df: DataFrame, keys: Sequence[str] = ROUTE_DAY) -> DataFrame:
    """Drop rows with a null in any key. Unlike ``dropna``, this keeps NaN and allows predicate pushdown."""
    return df.filter(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))


def deduplicate(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame on ``keys``, or on all columns by default."""
    return (_prepare_stream_for_dedup(df) if df.isStreaming else df).dropDuplicates(
        keys
    )


def usable_flights(flight_records: DataFrame, window: DateWindow) -> DataFrame:
    """Return records in the date window with a non-null origin and destination, including duplicates.

    This avoids a shuffle and is sufficient for steps whose results are unaffected by duplicates.
    """
    return drop_null_keys(filter_to_window(flight_records, window))


def clean_flights(flight_records: DataFrame, window: DateWindow) -> DataFrame:
    """Return the deduplicated usable flight records.

    All columns are compared, because two flights may differ only in a column that is unused downstream.
    """
    return deduplicate(usable_flights(flight_records, window))


def preview_flights(
    flight_records: DataFrame, window: DateWindow, limit: int = 5
) -> DataFrame:
    """Return up to ``limit`` arbitrary clean flights.

    Falls back to a full scan only if the first rows contain too few distinct flights.
    """
    flights = usable_flights(flight_records, window)
    sample = checkpoint(deduplicate(flights.limit(20 * limit)).limit(limit))
    return sample if sample.count() == limit else deduplicate(flights).limit(limit)


def _prepare_stream_for_dedup(df: DataFrame) -> DataFrame:
    """Normalize doubles and partially deduplicate a stream, which ``dropDuplicates`` only does in batch mode.

    The state store compares bytes, so signed zeros and NaNs need a canonical representation. Streaming also shuffles
    every duplicate of a row to the same task, so each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    double_cols = [name for name, sql_type in df.dtypes if sql_type == "double"]
    normalized_cols = {
        name: F.expr(f"nanvl({quoted(name)} + 0D, double('NaN'))")
        for name in double_cols
    }
    return df.mapInArrow(deduplicate_batches, df.schema.toNullable()).withColumns(
        normalized_cols
    )
