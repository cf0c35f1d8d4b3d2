"""Parse the weather service's JSON documents from a text column or from files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainroute.date_window import DateWindow
from rainroute.operators.nested import flatten_structs
from rainroute.operators.relational import with_columns_evaluated_once
from rainroute.runtime.scratch import broadcast_if_small, checkpoint
from rainroute.schemas import STATION_DOCUMENT

_ENVELOPE_SCHEMA = f"sealed_documents array<{STATION_DOCUMENT}>, corrupt string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# A document's string fields, typed as variant to expose their actual JSON types.
_TEXT_LEAVES_SCHEMA = """struct<data: array<struct<
    meta: struct<name: variant, state: variant, sids: array<variant>>, data: array<array<variant>>>>>"""


def read_response_files(
    spark: SparkSession, source_dir: str, start_date: date
) -> DataFrame:
    """Read saved ``*.json`` responses, one per file, as response rows.

    Documents omit the start date of their series, so the caller must supply it. File modification time is used as
    ``fetched_at``, so the most recently written file counts as the latest.
    """
    raw_files = spark.read.text(
        source_dir, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    modified_at = F.convert_timezone(
        None,
        F.lit("UTC"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz"),
    )
    return raw_files.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.xxhash64("_metadata.file_path").alias("request_id"),
        F.lit(start_date).alias("sdate"),
        modified_at.alias("fetched_at"),
        F.col("value").alias("body"),
    )


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Parse ``body`` into a ``document`` column, which is null unless the body is complete JSON matching the schema.

    ``from_json`` stops reading after the first value. Each body is therefore wrapped in an array with a sentinel
    document containing the body's hash, which is the second element only if the body is exactly one value.
    ``from_json`` also returns an object or array as raw JSON where it expects a string, so the rare body with a
    string that looks like one is parsed again to check its actual type.
    """
    sentinel = F.format_string('{"data":[{"meta":{"uid":%d}}]}', F.xxhash64("body"))
    wrapped = F.concat(
        F.lit('{"sealed_documents":['), F.col("body"), F.lit(","), sentinel, F.lit("]}")
    )
    parsed = with_columns_evaluated_once(
        responses,
        _envelope=F.from_json(wrapped, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS),
    )
    documents_sql = "_envelope.sealed_documents"
    looks_nested_sql = _any_text_leaf_sql(
        f"{documents_sql}[0]", "startswith(leaf, '[') OR startswith(leaf, '{')"
    )
    is_nested_sql = _any_text_leaf_sql(
        f"try_cast(try_parse_json(body) AS {_TEXT_LEAVES_SCHEMA})",
        "left(to_json(leaf), 1) IN ('[', '{')",
    )
    is_valid_sql = f"""CASE
        WHEN _envelope.corrupt IS NOT NULL OR NOT array_size({documents_sql}) <=> 2 THEN false
        WHEN NOT get({documents_sql}[1].data, 0).meta.uid <=> xxhash64(body) THEN false
        WHEN {looks_nested_sql} THEN {is_nested_sql} IS NOT TRUE
        ELSE true
        END"""
    validated = with_columns_evaluated_once(parsed, _intact=F.expr(is_valid_sql))
    return validated.withColumn(
        "document", F.expr(f"if(_intact, {documents_sql}[0], NULL)")
    ).drop("_envelope", "_intact")


def extract_stations(responses: DataFrame) -> DataFrame:
    """Return one flattened row per station in each response, with its array index as ``entry``.

    Stations are neither filtered nor deduplicated. Malformed bodies produce no rows.
    """
    entries = parse_bodies(responses).select(
        "request_id",
        "sdate",
        "fetched_at",
        F.posexplode("document.data").alias("entry", "station"),
    )
    return flatten_structs(entries)


def filter_responses_for_window(responses: DataFrame, window: DateWindow) -> DataFrame:
    """Keep responses that may contain readings in the window. A series can extend past its request's ``edate``."""
    return responses.filter(F.col("sdate") <= F.lit(window.end))


def filter_new_responses(responses: DataFrame, seen_ids: DataFrame) -> DataFrame:
    """Keep responses whose ``request_id`` is not currently in ``seen_ids``. Bodies below the lowest new ID are not read."""
    new_ids = checkpoint(
        responses.select("request_id").join(seen_ids, "request_id", "left_anti")
    )
    candidates = responses.filter(
        F.col("request_id") >= F.lit(new_ids.agg(F.min("request_id")).first()[0])
    )
    return candidates.join(broadcast_if_small(new_ids), "request_id", "left_semi")


def _any_text_leaf_sql(document_sql: str, predicate_sql: str) -> str:
    """Build SQL that tests whether the predicate holds for any ``leaf`` of the document that should be a string."""
    readings_sql = "flatten(array_compact(station.data))"
    leaf_arrays = (
        "array(station.meta.name, station.meta.state)",
        "station.meta.sids",
        readings_sql,
    )
    any_match_sql = " OR ".join(
        f"exists({leaves}, leaf -> {predicate_sql})" for leaves in leaf_arrays
    )
    return f"exists({document_sql}.data, station -> {any_match_sql})"
