"""Persisted precipitation and fact tables that stay in sync with revised readings, regardless of arrival order."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainroute.functions.columns import any_of, first_matching_label
from rainroute.operators.facts import route_day_weather
from rainroute.operators.relational import null_safe_join
from rainroute.operators.weather import (
    airport_readings,
    daily_precipitation,
    newest_readings,
)
from rainroute.runtime.scratch import checkpoint, persisted
from rainroute.schemas import ROUTE_DAY
from rainroute.sources.station_json import extract_stations, filter_new_responses
from rainroute.storage import tables

_RAIN_COLUMNS = ("pcpn_dep", "pcpn_arr")


class RainStore:
    """Stores precipitation per airport and day in ``daily``, and the underlying station readings in ``readings``."""

    def __init__(
        self, spark: SparkSession, folder: str, period: tables.Period = "month"
    ):
        self.readings = tables.reading_table(spark, f"{folder}/readings", period)
        self.daily = tables.daily_rain_table(spark, f"{folder}/daily", period)
        self._seen = tables.request_table(spark, f"{folder}/seen")

    def catch_up(self, responses: DataFrame) -> None:
        """Merge the stored responses that have not been processed yet. The rest are skipped without parsing."""
        new_responses = filter_new_responses(responses, self._seen.read())
        if not new_responses.isEmpty():
            self.add(extract_stations(new_responses))
            self._seen.append(new_responses)

    def add(self, stations: DataFrame) -> list[int]:
        """Merge the readings from ``stations`` and return the affected partitions.

        Totals for those partitions are fully recomputed, since a revision can also move a station to another airport.
        """
        partitions = self.readings.merge(
            airport_readings(stations).select(*self.readings.schema), newest_readings
        )
        if partitions:
            self.daily.replace(
                partitions, daily_precipitation(self.readings.read(partitions))
            )
        return partitions


class FactStore:
    """Stores ``facts`` and its two join inputs. ``route_days`` also retains rows that have no matching weather yet.

    All tables share the same partitioning, so a change to an input partition refreshes the same fact partition.
    """

    def __init__(
        self, spark: SparkSession, folder: str, period: tables.Period = "month"
    ):
        self.rain = RainStore(spark, f"{folder}/rain", period)
        self.route_days = tables.route_day_table(spark, f"{folder}/route_days", period)
        self.facts = tables.fact_table(spark, f"{folder}/facts", period)

    def renew(self, partitions: Collection[int]) -> None:
        if partitions:
            self.facts.replace(partitions, self._joined(partitions))

    def revise_weather(self, stations: DataFrame) -> DataFrame:
        """Apply station readings from additional responses and return the inserted, deleted and updated facts."""
        partitions = self.rain.add(stations)
        with persisted(self._joined(partitions)) as revised_facts:
            changes = checkpoint(
                _diff_rain_columns(self.facts.read(partitions), revised_facts)
            )
            self.facts.replace(partitions, revised_facts)
        return changes

    def _joined(self, partitions: Collection[int]) -> DataFrame:
        return route_day_weather(
            self.route_days.read(partitions), self.rain.daily.read(partitions)
        )


def _diff_rain_columns(before: DataFrame, after: DataFrame) -> DataFrame:
    old_names = {name: f"old_{name}" for name in _RAIN_COLUMNS}
    old = before.select(
        *ROUTE_DAY, *_RAIN_COLUMNS, F.lit(True).alias("existed")
    ).withColumnsRenamed(old_names)
    new = after.select(*ROUTE_DAY, *_RAIN_COLUMNS, F.lit(True).alias("exists"))
    action = first_matching_label(
        {
            "inserted": F.col("existed").isNull(),
            "deleted": F.col("exists").isNull(),
            "updated": any_of(
                ~F.col(name).eqNullSafe(F.col(old_name))
                for name, old_name in old_names.items()
            ),
        }
    )
    joined = null_safe_join(old, new, ROUTE_DAY, "full").withColumn("action", action)
    return joined.filter(F.col("action").isNotNull()).select(
        *ROUTE_DAY, "action", *old_names.values(), *_RAIN_COLUMNS
    )
