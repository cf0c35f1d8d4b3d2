"""Predicates and aggregate measures for late, cancelled and disrupted flights."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from rainroute.functions.columns import alias_expressions, sql_string_literal

# Exclusive thresholds for late flights (arrival delay in minutes) and overruns (actual / scheduled duration).
LATE_MINUTES = 30
OVERRUN_RATIO = 1.15

# Cancellation reasons: carrier, weather, air traffic system, security.
CANCELLATION_CODES = ("A", "B", "C", "D")
WEATHER_CODE = "B"

# Each cause has a <cause>_delay column, in minutes.
DELAY_CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")


@dataclass(frozen=True)
class Thresholds:
    """Thresholds and SQL predicates for the fact table's late, overrun and weather cancellation counts."""

    late_minutes: float = LATE_MINUTES
    overrun_ratio: float = OVERRUN_RATIO
    weather_code: str = WEATHER_CODE

    @property
    def late(self) -> str:
        return f"arr_delay > {float(self.late_minutes)}D"

    @property
    def overran(self) -> str:
        return f"try_divide(actual_elapsed_time, crs_elapsed_time) > {float(self.overrun_ratio)}D"

    @property
    def weather_cancelled(self) -> str:
        """SQL predicate that checks only the cancellation code, ignoring the ``cancelled`` flag."""
        return f"cancellation_code = {sql_string_literal(self.weather_code)}"


STANDARD_THRESHOLDS = Thresholds()


def is_late() -> Column:
    return F.expr(STANDARD_THRESHOLDS.late)


def overran() -> Column:
    return F.expr(STANDARD_THRESHOLDS.overran)


def is_weather_cancellation() -> Column:
    return F.expr(STANDARD_THRESHOLDS.weather_cancelled)


def is_cancelled() -> Column:
    return F.expr("cancelled = 1")


def is_disrupted() -> Column:
    return is_late() | is_cancelled() | F.expr("diverted = 1")


def delay_measures(thresholds: Thresholds = STANDARD_THRESHOLDS) -> list[Column]:
    """Return the fact table's aggregate expressions in schema order.

    Sums ignore nulls and return null if there are no values, so "unknown" is not mistaken for "no delay". A cancelled
    flight has a scheduled duration but no actual duration, so cancellations lower ``actual_vs_sch_time``.
    """
    return alias_expressions(
        {
            "sum_delays_arrival": "sum(arr_delay)",
            "sum_delays_weather": "sum(weather_delay)",
            "qty_flights": "count(op_carrier_fl_num)",
            "scheduled_el_time": "sum(crs_elapsed_time)",
            "actual_el_time": "sum(actual_elapsed_time)",
            "actual_vs_sch_time": "try_divide(sum(actual_elapsed_time), sum(crs_elapsed_time))",
            "sum_cancelled": "sum(cancelled)",
            "sum_diverted": "sum(diverted)",
            "delays_above_30": f"count_if({thresholds.late})",
            "delays_above_15perc": f"count_if({thresholds.overran})",
            "count_weather_canc": f"count_if({thresholds.weather_cancelled})",
        }
    )
