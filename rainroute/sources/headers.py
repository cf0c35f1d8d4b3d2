"""Read the header lines of many text files without scanning their full contents."""

import io
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainroute.runtime.scratch import checkpoint

# Extensions of files that Arrow and Spark decode identically.
_SUPPORTED_SUFFIXES = (".csv", ".txt", ".gz", ".bz2")
# Opening a file on an object store is I/O-bound, so each task opens this many concurrently.
_MAX_OPEN_FILES = 16


def read_file_headers(paths: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the ``header`` of every ``path``. Executors open each file and read its first line, whatever its length.

    If any file can only be opened by Spark, fall back to scanning ``lines`` for all headers. Each line must have its
    ``path``, its ``line_text`` and the ``split_start`` offset of the file split it was read from.
    """

    def read_first_line(uri: str) -> str | None:
        if not uri.endswith(_SUPPORTED_SUFFIXES):
            return None
        try:
            filesystem, path = FileSystem.from_uri(uri)
            with io.BufferedReader(filesystem.open_input_stream(path)) as stream:
                return (
                    stream.readline()
                    .decode("utf-8-sig")
                    .removesuffix("\n")
                    .removesuffix("\r")
                )
        except (OSError, UnicodeDecodeError, pa.ArrowException):
            return None

    def add_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
            for batch in batches:
                first_lines = pool.map(read_first_line, batch["path"].to_pylist())
                yield batch.append_column("header", pa.array(first_lines, pa.string()))

    # Rebalance because a listing is partitioned by file size: each large file would get its own task and checkpoint file.
    headers = checkpoint(
        paths.hint("rebalance", "path").mapInArrow(
            add_headers, "path string, header string"
        )
    )
    if headers.filter("header IS NULL").isEmpty():
        return headers
    first_splits = lines.filter("split_start = 0").withColumn(
        "place", F.monotonically_increasing_id()
    )
    return checkpoint(
        first_splits.groupBy("path").agg(F.min_by("line_text", "place").alias("header"))
    )
