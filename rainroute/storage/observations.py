"""Daily station observations stored as Parquet, partitioned by year and airport."""

from pyspark.sql import DataFrame, SparkSession

from rainroute.operators.relational import repartition_for_write
from rainroute.schemas import AIRPORT, to_ddl
from rainroute.storage.staging import WriteMode

OBSERVATION = {
    "uid": "bigint",
    **AIRPORT,
    "date": "date",
    "year": "int",
    "month": "int",
    "day": "int",
    "day_of_year": "int",
    "pcpn": "string",
}
_PARTITION_COLUMNS = ("year", "faa")


def write_observations(
    observations: DataFrame, path: str, mode: WriteMode = "overwrite"
) -> None:
    """Write observations partitioned by year and airport.

    Rows are shuffled by year and station, so an airport gets one file per year, or more if stations share its code.
    """
    writer = repartition_for_write(
        observations.select(*OBSERVATION), "year", "uid"
    ).write
    writer.option("partitionOverwriteMode", "static").partitionBy(
        *_PARTITION_COLUMNS
    ).parquet(path, mode=mode)


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """Read with an explicit schema, since Spark would infer partition values such as ``007`` and ``1E5`` as numbers."""
    return spark.read.schema(to_ddl(OBSERVATION)).parquet(path).select(*OBSERVATION)
