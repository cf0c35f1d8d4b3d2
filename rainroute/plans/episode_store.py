"""Persisted weather cancellation episodes, which late-arriving records can extend or merge."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rainroute.functions.columns import alias_expressions
from rainroute.functions.dates import month_number
from rainroute.runtime.scratch import land, temporary_folder
from rainroute.storage import tables


class EpisodeStore:
    """Sessionizes each airport's cancellations into ``episodes``, with at most ``gap`` between consecutive events.

    Episodes are built from totals per airport and minute, so the time range bounds even the busiest airport's rows.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(hours=6)
    ):
        self.episodes = tables.episode_table(spark, f"{folder}/episodes")
        self._minutes = tables.cancellation_table(spark, f"{folder}/minutes")
        self._gap = gap

    def update(self, minute_totals: DataFrame) -> None:
        """Upsert per-minute totals and rewrite only the monthly episode partitions that change.

        An episode that ends more than ``gap`` before the first affected month is closed, so totals are read only from
        where the open episodes begin. Episodes can only grow or merge, so one whose start time no longer matches has
        been merged into another.
        """
        if not (affected_months := self._minutes.upsert(minute_totals)):
            return
        is_open = (
            month_number(F.col("last_time") + F.lit(self._gap)) >= affected_months[0]
        )
        existing = self.episodes.read().filter(is_open)
        start_month = min(affected_months + self.episodes.partitions_of(existing))
        recent_totals = self._minutes.read(
            [month for month in self._minutes.partitions() if month >= start_month]
        )
        with temporary_folder(minute_totals.sparkSession, "episodes") as temp_dir:
            current = land(
                self._grouped(recent_totals).filter(is_open), f"{temp_dir}/current"
            )
            stale = existing.join(
                current, list(self.episodes.keys), "left_anti"
            ).withColumn("cancellations", F.lit(0))
            self.episodes.upsert(
                current.subtract(existing).unionByName(stale),
                keep=F.col("cancellations") > 0,
            )

    def _grouped(self, minute_totals: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy("origin").orderBy("time")
        aggregations = {
            "first_time": "min(time)",
            "last_time": "max(time)",
            "cancellations": "sum(cancellations)",
            "carriers": "bigint(size(array_distinct(flatten(collect_set(carriers)))))",
        }
        return (
            minute_totals.withColumn(
                "after_pause",
                F.col("time") - F.lag("time").over(window_spec) > F.lit(self._gap),
            )
            .withColumn("episode", F.count_if("after_pause").over(window_spec))
            .groupBy("origin", "episode")
            .agg(*alias_expressions(aggregations))
            .drop("episode")
        )
