"""Durable tracking of completed work units in a long-running job."""

from pyspark.sql import DataFrame, SparkSession

from rainroute.runtime import files


class CompletionLedger:
    """Write a marker file after each unit completes, using the unit's name as both the file name and its content."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def finished(self) -> set[str]:
        return set(files.list_names(self._spark, self._folder))

    def table(self) -> DataFrame:
        """Return every completed ``unit`` as a DataFrame for use in joins."""
        files.make_folder(self._spark, self._folder)
        return self._spark.read.text(self._folder).toDF("unit")

    def record(self, unit: str) -> None:
        files.write_text(self._spark, f"{self._folder}/{unit}", unit)
