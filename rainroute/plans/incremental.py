"""Incrementally update stored tables with new dates, late-arriving flight records and new station metadata.

Each job is idempotent and touches only the affected partitions.
"""

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainroute.date_window import DateWindow
from rainroute.functions.columns import first_matching_label
from rainroute.functions.flights import delay_measures
from rainroute.operators.cleaning import clean_flights, usable_flights, filter_to_window
from rainroute.operators.dimensions import merge_schedules, build_schedule_dimension
from rainroute.operators.facts import aggregate_route_day_metrics, route_day_weather
from rainroute.operators.relational import (
    null_safe_join,
    latest_per_key,
    split_by_bloom_filter_on_columns,
)
from rainroute.operators.weather import current_airports, newest_descriptions
from rainroute.runtime.scratch import checkpoint, land, persisted, temporary_folder
from rainroute.schemas import (
    FACT,
    FLIGHT,
    FLIGHT_KEY,
    ROUTE_DAY,
    SCHEDULE,
    SCHEDULE_KEY,
)
from rainroute.storage.stored_table import StoredTable

log = logging.getLogger(__name__)


def append_new_days(
    facts: StoredTable,
    flight_records: DataFrame,
    rain: DataFrame,
    window: DateWindow,
    **extra_columns: Column,
) -> DateWindow:
    """Append facts from the day after the latest stored date to the end of the window, and return that date range.

    An empty table loads from the window start, and missed days are caught up. ``extra_columns`` are added to each row.
    """
    latest_date = get_latest_date(facts)
    pending = DateWindow(
        latest_date + timedelta(days=1) if latest_date else window.start, window.end
    )
    if pending.days:
        route_days = aggregate_route_day_metrics(clean_flights(flight_records, pending))
        facts.append(
            route_day_weather(
                route_days, filter_to_window(rain, pending, "date")
            ).withColumns(extra_columns)
        )
        log.info("Appended %s to %s", pending.start, pending.end)
    else:
        log.info("Nothing to add: the facts reach %s", latest_date)
    return pending


def get_latest_date(facts: StoredTable) -> date | None:
    """Return the latest flight date, or None if the table is empty. Reads only the latest non-empty partition."""
    for partition in reversed(facts.partitions()):
        if latest_date := facts.read([partition]).agg(F.max("fl_date")).first()[0]:
            return latest_date
    return None


def merge_delivered_schedules(
    schedules: StoredTable, deliveries: DataFrame, window: DateWindow
) -> DataFrame:
    """Extend the date ranges of existing schedules and insert new ones. Return changed rows with their ``action``."""
    first_date = F.col("first_flight_in_ds")
    last_date = F.col("last_flight_in_ds")
    with persisted(
        build_schedule_dimension(usable_flights(deliveries, window))
    ) as incoming:
        existing = schedules.read(schedules.partitions_of(incoming))
        matched = null_safe_join(
            existing, incoming.select(*SCHEDULE_KEY), SCHEDULE_KEY, "left_semi"
        )
        merged = merge_schedules(
            matched.withColumns(
                {"old_first": first_date, "old_last": last_date}
            ).unionByName(incoming, allowMissingColumns=True),
            F.min("old_first").alias("old_first"),
            F.max("old_last").alias("old_last"),
        )
        is_extended = (first_date < F.col("old_first")) | (
            last_date > F.col("old_last")
        )
        action = first_matching_label(
            {"inserted": F.col("old_first").isNull(), "updated": is_extended}
        )
        changes = checkpoint(
            merged.select(*SCHEDULE, action.alias("action")).filter(
                F.col("action").isNotNull()
            )
        )
    schedules.upsert(changes)
    return changes


def upsert_route_days(
    route_days: StoredTable, flight_records: DataFrame, window: DateWindow
) -> list[int]:
    """Recompute the affected route-days from all flight records received so far, and return the affected partitions.

    The record history is stored in the table's ``reports`` subdirectory. Duplicates are dropped on read, and removed
    permanently when small files are compacted.
    """
    history = route_days.companion("reports", dict(flight_records.dtypes))
    incoming = usable_flights(flight_records, window)
    with temporary_folder(route_days.spark, "reports") as temp_dir:
        affected_keys = land(
            incoming.select(*ROUTE_DAY).distinct(), f"{temp_dir}/touched"
        )
        if not (partitions := history.partitions_of(affected_keys)):
            return []
        to_compact = partitions if history.is_fragmented(partitions) else []
        history.replace(
            to_compact, clean_flights(history.read(to_compact), window), bulk=incoming
        )
        # Bloom filter false positives include all rows of a route-day, so their recomputed metrics are unchanged.
        candidates, _ = split_by_bloom_filter_on_columns(
            history.read(partitions), affected_keys, ROUTE_DAY
        )
        return route_days.upsert(
            aggregate_route_day_metrics(clean_flights(candidates, window))
        )


def upsert_late_flights(
    facts: StoredTable,
    late_flights: StoredTable,
    flight_records: DataFrame,
    deliveries: DataFrame,
    rain: DataFrame,
    window: DateWindow,
) -> DataFrame:
    """Upsert facts for route-days with new late-arriving flights, and return them with their ``new_flights`` count.

    A flight is new unless it equals a row in the bulk ``flight_records`` or in ``late_flights``. New flights are
    appended to ``late_flights`` last, so a retry after an earlier failure detects them again and writes the same facts.
    """
    incoming = usable_flights(deliveries.select(*FLIGHT), window)
    affected_keys = checkpoint(incoming.select(*ROUTE_DAY).distinct())
    min_date, max_date = affected_keys.agg(F.min("fl_date"), F.max("fl_date")).first()
    affected_window = DateWindow(min_date or window.start, max_date or window.start)
    existing = flight_records.select(*FLIGHT).unionByName(
        late_flights.read(late_flights.partitions_of(affected_keys))
    )
    # Route-days that are Bloom filter false positives have no new flights and are filtered out below.
    existing, _ = split_by_bloom_filter_on_columns(
        filter_to_window(existing, affected_window), affected_keys, ROUTE_DAY
    )
    combined = existing.withColumn("is_new", F.lit(False)).unionByName(
        incoming.withColumn("is_new", F.lit(True))
    )
    flights = checkpoint(
        combined.groupBy(*FLIGHT).agg(F.every("is_new").alias("is_new"))
    )

    measures = [*delay_measures(), F.count_if("is_new").alias("new_flights")]
    route_days = (
        flights.groupBy(*ROUTE_DAY).agg(*measures).filter(F.col("new_flights") > 0)
    )
    recomputed = route_day_weather(
        route_days, filter_to_window(rain, affected_window, "date")
    )
    stored_facts, _ = split_by_bloom_filter_on_columns(
        facts.read(facts.partitions_of(affected_keys)), affected_keys, ROUTE_DAY
    )
    stored_facts = stored_facts.select(*ROUTE_DAY, F.lit("updated").alias("action"))
    action = F.coalesce("action", F.lit("inserted")).alias("action")
    changes = checkpoint(
        null_safe_join(recomputed, stored_facts, ROUTE_DAY, "left").select(
            *FACT, "new_flights", action
        )
    )
    facts.upsert(changes)
    late_flights.append(flights.filter("is_new"))
    return changes


def apply_corrections(
    flights: StoredTable, deliveries: DataFrame, window: DateWindow
) -> None:
    """Replace each flight's stored rows with its latest correction, unless a newer one has already been applied."""
    incoming = usable_flights(deliveries, window).select(*flights.schema)
    applied = flights.read(flights.partitions_of(incoming)).filter(
        F.col("delivery_id").isNotNull()
    )
    flights.upsert(
        latest_per_key(
            applied.union(incoming), FLIGHT_KEY, ["received_at", "delivery_id"]
        )
    )


def upsert_airports(airports: StoredTable, stations: DataFrame) -> None:
    """Upsert airport metadata from ``stations``. An older revision never overwrites a newer one."""
    airports.merge(current_airports(stations), newest_descriptions)
