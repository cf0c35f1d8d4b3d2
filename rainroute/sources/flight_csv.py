"""Ingest flight CSV extracts whose headers differ from file to file.

Spark's CSV reader applies one header to a whole directory. These files are read as plain text instead, which splits
large files across many tasks, and each line is joined to the header of its own file.
"""

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainroute.functions import csv_fields
from rainroute.functions.columns import alias_expressions
from rainroute.operators.relational import with_columns_evaluated_once, null_safe_join
from rainroute.runtime import files
from rainroute.runtime.scratch import broadcast_if_small, checkpoint, land
from rainroute.schemas import FLIGHT
from rainroute.sources.headers import read_file_headers
from rainroute.sources.line_archive import decode_entry_name, get_first_lines
from rainroute.storage.staging import WriteMode

SUFFIX = ".csv"

_PARSERS = {
    "string": csv_fields.parse_text,
    "date": csv_fields.parse_date,
    "int": csv_fields.parse_whole_number,
    "double": csv_fields.parse_decimal,
}

# Non-empty fields of unknown columns as sorted name=value pairs, kept because they can distinguish two flights.
_NON_EMPTY_OTHER_INDICES_SQL = "filter(other_places, place -> get(fields, place) <> '')"
_OTHER_FIELDS_SQL = f"""if(size({_NON_EMPTY_OTHER_INDICES_SQL}) > 0,
    array_join(sort_array(transform({_NON_EMPTY_OTHER_INDICES_SQL}, place -> names[place] || '=' || fields[place])), ';'), NULL)"""


def ingest_flight_csv(
    spark: SparkSession,
    source_dir: str,
    landing_dir: str,
    quarantine_dir: str,
    mode: WriteMode = "overwrite",
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Return the valid ``*.csv`` lines in ``source_dir`` as ``file_name``, the flight columns and ``other_fields``.

    Invalid lines are written to ``quarantine_dir`` with a reason. The text is parsed once and saved as Parquet in a new
    ``landing_dir``, so that later steps scan only the columns they need. ``names`` limits the job to the given files.
    """
    parsed = land(
        parse_lines(read_lines_with_headers(spark, source_dir, names)), landing_dir
    )
    parsed.filter("fault IS NOT NULL").select("file_name", "fault.*").write.parquet(
        quarantine_dir, mode=mode
    )
    return parsed.filter("fault IS NULL").drop("fault")


def list_flight_files(spark: SparkSession, source_dir: str) -> list[str]:
    return [
        name for name in files.list_names(spark, source_dir) if name.endswith(SUFFIX)
    ]


def read_lines_with_headers(
    spark: SparkSession, source_dir: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Read every line of the directory's ``*.csv`` files, joined to its file's header.

    A subdirectory named ``*.csv`` is treated as one file whose parts each have a header, as Spark writes them.
    """
    depth = len(re.findall("[^/]+", files.qualify_path(spark, source_dir)))
    csv_path_pattern = rf"^(?:[^/]+/+){{{depth}}}([^/]*\{SUFFIX})(?:/[^/]+)?$"
    paths = (
        source_dir
        if names is None
        else [f"{source_dir}/{_escape_glob(name)}" for name in names]
    )
    # Spark pushes a path filter down to the file listing, so other files are never opened.
    is_csv = F.col("_metadata.file_path").rlike(csv_path_pattern)
    listing = spark.read.load(paths, "binaryFile", recursiveFileLookup=True).filter(
        is_csv
    )
    raw_lines = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).filter(
        is_csv
    )
    lines = raw_lines.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split_start",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
    )
    file_name = decode_entry_name(F.regexp_extract("path", csv_path_pattern, 1))
    headers = read_file_headers(
        listing.selectExpr("_metadata.file_path AS path"), lines
    ).withColumn("file_name", file_name)
    return _with_headers(lines, headers, "path").drop("path", "split_start")


def archived_lines_with_headers(archive: DataFrame) -> DataFrame:
    """Like ``read_lines_with_headers``, but for files archived as a table of numbered lines."""
    lines = archive.filter(F.col("file_name").endswith(SUFFIX))
    headers = checkpoint(
        get_first_lines(lines).select("file_name", F.col("line_text").alias("header"))
    )
    return _with_headers(lines.select("file_name", "line_text"), headers, "file_name")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into typed columns according to its header.

    An invalid line gets a ``fault`` struct with ``reason``, ``column_name`` and ``line_text``. If several values are
    invalid, the leftmost is reported. Parsing is a single projection, so Spark converts each field only once however
    often the result is used.
    """
    raw_exprs = {
        name: f"get(fields, get(places, {index}))" for index, name in enumerate(FLIGHT)
    }
    parsed_exprs = {
        name: _PARSERS[FLIGHT[name]](raw_expr) for name, raw_expr in raw_exprs.items()
    }
    typed_columns = [name for name, sql_type in FLIGHT.items() if sql_type != "string"]
    invalid_flags_sql = "array({})".format(
        ", ".join(
            f"{parsed_exprs[name]} IS NULL AND {raw_exprs[name]} <> ''"
            for name in typed_columns
        )
    )
    typed_indices_sql = "array({})".format(
        ", ".join(f"get(places, {list(FLIGHT).index(name)})" for name in typed_columns)
    )
    first_invalid_sql = f"get(names, array_min(zip_with({typed_indices_sql}, {invalid_flags_sql}, (place, bad) -> if(bad, place, NULL))))"
    error_sql = f"""CASE
        WHEN array_position({invalid_flags_sql}, true) = 0 AND array_size(fields) = array_size(names) THEN NULL
        WHEN names IS NULL THEN {_fault("bad_header")}
        WHEN fields IS NULL THEN {_fault("broken_quoting")}
        WHEN size(fields) <> size(names) THEN {_fault("field_count")}
        ELSE {_fault("bad_value", first_invalid_sql)}
        END"""
    data_lines = lines.filter("line_text <> '' AND line_text <> header")
    split_lines = with_columns_evaluated_once(
        data_lines, fields=F.expr(csv_fields.split_fields("line_text"))
    )
    return split_lines.select(
        "file_name",
        *alias_expressions(
            parsed_exprs | {"other_fields": _OTHER_FIELDS_SQL, "fault": error_sql}
        ),
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double, date or string) that fits all values of each column in each file.

    The header line is treated as a row of empty values, so that a file with no data still lists its columns.
    """
    fields_sql = f"if(line_text = header, array_repeat('', size(names)), {csv_fields.split_fields('line_text')})"
    values = (
        with_columns_evaluated_once(lines, fields=F.expr(fields_sql))
        .filter("size(fields) = size(names)")
        .selectExpr("file_name", "names", "posexplode(fields) AS (place, text)")
    )
    # Type codes are ordered so that a column's minimum and maximum code determine its type.
    type_code_sql = f"""CASE
        WHEN text = '' THEN NULL
        WHEN NOT contains(text, '.') AND {csv_fields.parse_integer("text", "bigint")} IS NOT NULL THEN 1
        WHEN {csv_fields.is_decimal("text")} THEN 2
        WHEN {csv_fields.parse_date("text")} IS NULL THEN 3
        ELSE 4
        END"""
    data_type_sql = """CASE
        WHEN max(kind) = 1 THEN 'bigint' WHEN max(kind) = 2 THEN 'double' WHEN min(kind) = 4 THEN 'date' ELSE 'string'
        END"""
    column_stats = (
        values.selectExpr(
            "file_name",
            "place + 1 AS position",
            "names[place] AS column_name",
            f"{type_code_sql} AS kind",
        )
        .groupBy("file_name", "position", "column_name")
        .agg(*alias_expressions({"data_type": data_type_sql, "filled": "count(kind)"}))
    )
    is_known = F.col("column_name").isin(*FLIGHT).alias("known")
    return column_stats.select(
        "file_name", "position", "column_name", is_known, "data_type", "filled"
    )


def _fault(reason: str, column_name_sql: str = "string(NULL)") -> str:
    return f"named_struct('reason', '{reason}', 'column_name', {column_name_sql}, 'line_text', line_text)"


def _with_headers(lines: DataFrame, headers: DataFrame, join_key: str) -> DataFrame:
    """Join lines to their headers. Many files share one, so each distinct header is parsed once and joined by hash."""
    headers = headers.withColumn("layout", F.xxhash64("header"))
    layouts = _parse_headers(headers.select("layout", "header").distinct())
    lines_with_layout = null_safe_join(
        lines, broadcast_if_small(headers.drop("header")), [join_key]
    )
    return null_safe_join(
        lines_with_layout, broadcast_if_small(layouts), ["layout"]
    ).drop("layout")


def _escape_glob(name: str) -> str:
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", name)


def _parse_headers(headers: DataFrame) -> DataFrame:
    """Add each header's column ``names`` and the indices of flight (``places``) and other (``other_places``) columns.

    A missing flight column has index -1. Duplicate names resolve to their first occurrence.
    """
    names = F.col("names")
    known_names = F.array(*map(F.lit, FLIGHT))

    def find_indices(column_names: Column) -> Column:
        return F.transform(
            column_names, lambda name: (F.array_position(names, name) - 1).cast("int")
        )

    # Avoid lower() for ASCII names: its first call in a JVM spends seconds loading Unicode tables.
    lowercase_sql = rf"if(name RLIKE r'\P{{ASCII}}', lower(name), translate(name, '{ascii_uppercase}', '{ascii_lowercase}'))"
    lowercase_names = F.expr(
        f"transform({csv_fields.split_fields('header')}, name -> {lowercase_sql})"
    )
    return headers.withColumn("names", lowercase_names).withColumns(
        {
            "places": find_indices(known_names),
            "other_places": find_indices(F.array_except(names, known_names)),
        }
    )
