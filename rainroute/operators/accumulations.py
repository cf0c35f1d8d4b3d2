"""Multi-day precipitation accumulations: days flagged ``S``, followed by a total such as ``0.45A``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainroute.functions.rain import ACCUMULATED, DEFERRED, parse_hundredths, to_inches
from rainroute.operators.relational import with_run_start
from rainroute.runtime.scratch import checkpoint

PERIOD = ("uid", "run_start", "period")


def get_accumulation_period_days(observations: DataFrame) -> DataFrame:
    """Return deferred and accumulated readings with the ``PERIOD`` columns. Only totals have an ``amount``."""
    raw_pcpn = F.col("pcpn")
    amount = F.when(
        raw_pcpn.endswith(ACCUMULATED),
        parse_hundredths(F.left(raw_pcpn, F.length(raw_pcpn) - 1)),
    )
    flagged = observations.withColumn("amount", amount).filter(
        (raw_pcpn == DEFERRED) | F.isnotnull("amount")
    )
    # A total ends its period, so the count of preceding totals identifies each period in a run of consecutive days.
    preceding_days = (
        Window.partitionBy("uid")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return with_run_start(flagged, ["uid"], "date").withColumn(
        "period", F.count("amount").over(preceding_days)
    )


def distribute_multi_day_totals(observations: DataFrame) -> DataFrame:
    """Return precipitation in inches per airport and day, with multi-day totals distributed over their periods.

    ``measured_pcpn`` holds daily readings, ``spread_pcpn`` the distributed amounts, and ``pcpn`` their sum. Each total
    is split evenly in whole hundredths, with the remainder allocated to the last days so that the sum is preserved.
    Deferred days without a closing total receive no allocation.
    """
    observations = checkpoint(observations.select("uid", "faa", "date", "pcpn"))
    period_window = Window.partitionBy(*PERIOD)
    period_aggs = {
        "total": F.max("amount"),
        "days": F.count("*"),
        "last_day": F.max("date"),
    }
    period_days = get_accumulation_period_days(observations).withColumns(
        {name: agg.over(period_window) for name, agg in period_aggs.items()}
    )
    share_sql = "(total - pmod(total, days)) DIV days + int(datediff(last_day, date) < pmod(total, days)) AS share"
    daily_shares = period_days.selectExpr("faa", "date", share_sql)
    measured = observations.select(
        "faa", "date", parse_hundredths(F.col("pcpn")).alias("measured")
    )
    return (
        measured.unionByName(daily_shares, allowMissingColumns=True)
        .groupBy("faa", "date")
        .agg(
            to_inches(F.sum("measured")).alias("measured_pcpn"),
            to_inches(F.sum("share")).alias("spread_pcpn"),
            to_inches(F.sum(F.coalesce("measured", "share"))).alias("pcpn"),
        )
    )
