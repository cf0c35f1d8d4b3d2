"""Graph analysis of the route network. Flights are aggregated to routes before any iterative algorithm runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainroute.functions.columns import explode_records
from rainroute.functions.flights import is_weather_cancellation
from rainroute.operators.dimensions import airport_codes
from rainroute.operators.graph import label_components, page_rank, shortest_paths
from rainroute.operators.relational import null_safe_join
from rainroute.runtime.scratch import checkpoint
from rainroute.schemas import ROUTE, ROUTE_DAY


def compute_airport_pagerank(flights: DataFrame) -> DataFrame:
    """Compute each airport's PageRank, with edges weighted by flight count."""
    edges = flights.groupBy(*ROUTE).count().toDF("source", "target", "weight")
    return page_rank(edges).toDF("code", "departures", "score")


def find_shortest_paths_from_hub(flights: DataFrame) -> DataFrame:
    """Find the minimum number of legs and the minimum scheduled minutes from the busiest origin to every airport."""
    duration = F.col("crs_elapsed_time")
    min_duration = F.min(F.when(duration > 0, duration))
    routes = checkpoint(
        flights.groupBy(*ROUTE).agg(
            F.count("*").alias("flights"), min_duration.alias("length")
        )
    )
    origins = routes.groupBy(F.col("origin").alias("node")).agg(
        F.sum("flights").alias("flights")
    )
    hub = checkpoint(origins.orderBy(F.desc("flights"), "node").limit(1).select("node"))
    edges = routes.filter(F.isnotnull("length")).withColumnsRenamed(
        {"origin": "source", "dest": "target"}
    )
    paths = shortest_paths(edges, hub).toDF("code", "legs", "minutes")
    return (
        airport_codes(routes)
        .withColumn("hub", hub.scalar())
        .join(paths, "code", "left")
    )


def find_disruption_clusters(flights: DataFrame) -> DataFrame:
    """Group airport-days with weather cancellations into connected components.

    Edges link the endpoints of a cancelled flight, and consecutive days at the same airport.
    """
    route_days = checkpoint(
        flights.filter(is_weather_cancellation()).groupBy(*ROUTE_DAY).count()
    )
    endpoints = explode_records(
        {"airport": F.col("origin"), "count": F.col("count")},
        {"airport": F.col("dest"), "count": 0},
    )
    airport_days = (
        route_days.select("fl_date", endpoints)
        .groupBy("fl_date", "airport")
        .agg(F.sum("count").alias("departures"))
    )
    # Assign ids in date order so that neighbouring nodes get nearby ids. The checkpoint keeps the ids stable.
    nodes = checkpoint(
        airport_days.sort("fl_date", "airport").withColumn(
            "node", F.monotonically_increasing_id()
        )
    )

    flight_edges = route_days
    for endpoint, role in zip(ROUTE, ("source", "target")):
        node_ids = nodes.select(
            "fl_date", F.col("airport").alias(endpoint), F.col("node").alias(role)
        )
        flight_edges = null_safe_join(flight_edges, node_ids, ["fl_date", endpoint])
    window = Window.partitionBy("airport").orderBy("fl_date")
    next_day_node = F.when(
        F.datediff(F.lead("fl_date").over(window), "fl_date") == 1,
        F.lead("node").over(window),
    )
    edges = (
        flight_edges.select("source", "target")
        .union(nodes.select("node", next_day_node))
        .filter(F.isnotnull("target"))
    )

    labelled_nodes = checkpoint(label_components(nodes, edges))
    clusters = labelled_nodes.groupBy("component").agg(
        F.min("fl_date").alias("cluster_date"),
        F.min_by("airport", "node").alias("cluster_airport"),
        F.count("*").alias("cluster_size"),
        F.sum("departures").alias("cluster_cancellations"),
    )
    return null_safe_join(
        labelled_nodes.select("airport", "fl_date", "component"),
        clusters,
        ["component"],
    ).drop("component")
