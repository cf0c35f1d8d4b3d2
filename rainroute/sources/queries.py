"""Queries that read raw flight files and weather documents from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from rainroute.dataset import Dataset
from rainroute.runtime.scratch import new_scratch_path
from rainroute.sources import flight_csv
from rainroute.sources.line_archive import restore_files_with_headers


def ingest_flight_csv(spark: SparkSession, input_dir: str) -> DataFrame:
    """Restore the archived flight files, parse them into typed rows, and quarantine invalid lines."""
    work_dir = new_scratch_path(spark, "ingest")
    restore_files_with_headers(
        Dataset(spark, input_dir).flight_csv_lines, f"{work_dir}/source"
    )
    return flight_csv.ingest_flight_csv(
        spark, f"{work_dir}/source", f"{work_dir}/landing", f"{work_dir}/quarantine"
    )


def infer_flight_csv_schema(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each flight file's columns, with the type inferred from all of their values."""
    archive = Dataset(spark, input_dir).spread(
        "flight_csv_lines", "file_name", "line_no"
    )
    return flight_csv.infer_column_types(
        flight_csv.archived_lines_with_headers(archive)
    )


def scan_station_json(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one flattened row per station in each parseable weather response."""
    return (
        Dataset(spark, input_dir)
        .stations.withColumnRenamed("entry", "position")
        .drop("sdate", "fetched_at")
    )
