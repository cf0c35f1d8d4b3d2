"""Process text in Python using Arrow batch slices sized so that working arrays fit in the CPU cache."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainroute.functions.columns import column
from rainroute.operators.relational import (
    with_columns_evaluated_once,
    unique_column_name,
)
from rainroute.runtime.shipping import ship_package

SLICE_BYTES = 2**16
_ROW_BYTES = 16


def text_bytes(rows: pa.RecordBatch, column_name: str = "text") -> list[bytes]:
    """Return a text column as UTF-8 bytes, treating nulls as empty."""
    return [
        text or b"" for text in rows[column_name].cast(pa.large_binary()).to_pylist()
    ]


def text_strings(rows: pa.RecordBatch, column_name: str = "text") -> list[str]:
    """Return a text column as strings, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in text_bytes(rows, column_name)]


def slice_batch(
    rows: pa.RecordBatch, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into slices of about ``size`` bytes of ``text`` (tokens for a list column)."""
    length_func = (
        pc.list_value_length
        if pa.types.is_list(rows["text"].type)
        else pc.binary_length
    )
    end_offsets = np.cumsum(
        length_func(rows["text"]).fill_null(0).to_numpy() + _ROW_BYTES
    )
    start_indices = np.unique(end_offsets // size, return_index=True)[1].tolist()
    for start, stop in pairwise([*start_indices, rows.num_rows]):
        yield rows.slice(start, stop - start)


def list_array(values: np.ndarray | pa.Array, lengths: Iterable[int]) -> pa.ListArray:
    """Build an Arrow list array from flat values and the length of each list."""
    end_offsets = np.cumsum(
        lengths if isinstance(lengths, np.ndarray) else np.fromiter(lengths, int)
    )
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, end_offsets), pa.int32()), values
    )


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def map_slices(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Map each batch slice to any number of output rows. The input must have a ``text`` column."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            func(batch_slice)
            for batch in batches
            for batch_slice in slice_batch(batch, size)
        )

    return map_batches(rows, apply, schema)


def with_computed_columns(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], dict[str, pa.Array]],
    output_types: dict[str, str],
    size: int = SLICE_BYTES,
    **inputs: Column,
) -> DataFrame:
    """Add columns by applying ``func`` to slices of ``inputs``. ``output_types`` maps their names to SQL types.

    One input must be named ``text``. Only the inputs are serialised to Python, and only once, regardless of how the
    results are used downstream.
    """
    ship_package(rows.sparkSession)
    names = list(inputs)

    def compute(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for arrays in batches:
            for batch_slice in slice_batch(
                pa.record_batch(list(arrays) if len(names) > 1 else [arrays], names),
                size,
            ):
                results = func(batch_slice)
                yield pa.StructArray.from_arrays(
                    [results[name] for name in output_types], list(output_types)
                )

    schema = ", ".join(f"{name} {sql_type}" for name, sql_type in output_types.items())
    result_column = unique_column_name(rows, "result")
    result_df = with_columns_evaluated_once(
        rows, **{result_column: F.arrow_udf(compute, schema)(*inputs.values())}
    )
    return result_df.withColumns(
        {name: column(result_column)[name] for name in output_types}
    ).drop(result_column)
