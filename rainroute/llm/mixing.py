"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of its documents in shuffled order, repeated for a few epochs. A document's virtual finish time
is the cumulative size of its queue up to and including it, divided by the source's target. All documents are sorted by
that time and truncated at the budget, so every prefix of the mix also holds the sources in proportion.

Only ids and sizes are sorted, using range partitioning, so a source of any size is spread across all tasks. The sources
are also kept in a DataFrame, so there is no limit on their number.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainroute.functions.columns import column, row_hash
from rainroute.llm.tables import (
    Store,
    literal_table,
    materialise,
    with_prefix_sums,
    workspace,
)
from rainroute.operators.relational import null_safe_join, unique_column_name

# Adds ``weight`` to a DataFrame of ``source`` and ``source_size``. May use the store for intermediate results.
Weighting = Callable[[DataFrame, Store], DataFrame]


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""

    def add_weights(sources: DataFrame, _: Store) -> DataFrame:
        records = (
            {"source": source, "weight": weight} for source, weight in weights.items()
        )
        weight_lookup = literal_table(
            sources.sparkSession, records, "source string, weight double"
        )
        return null_safe_join(sources, weight_lookup, ["source"], "left")

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources, sorted by code point with the null source last."""

    def add_weights(sources: DataFrame, store: Store) -> DataFrame:
        numbered = with_prefix_sums(
            sources, [F.asc_nulls_last("source")], store, number=F.lit(1)
        )
        return numbered.withColumn(
            "weight",
            F.get(F.lit(list(weights)), (F.col("number") % len(weights)).cast("int")),
        )

    return add_weights


def plan_mix(
    documents: DataFrame,
    weighting: Weighting,
    size: Column,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Compute how many times, and at which positions, each document appears in the mix.

    ``budget`` defaults to the total size of all documents and is allocated to sources by weight. Each target is capped
    at ``max_epochs`` times the source's size, and the excess is redistributed to the other sources by weight. The mix
    ends at the document boundary nearest the budget, or when all sources are exhausted. The same seed gives the same
    mix on any cluster.

    Returns one row per document: its id, ``source``, ``size``, ``source_size``, the source's ``target``, its ascending
    zero-based ``positions`` in the mix, and ``taken``, its size times the number of positions.

    Null is treated as a regular source. Null or negative sizes and weights count as 0, and such documents and sources
    are never sampled. Duplicate rows and rows with null ids are separate documents. Empty input gives empty output.
    """
    doc_sizes = documents.select(
        column(id_column).alias("id"),
        column(source_column).alias("source"),
        size.alias("size"),
    )
    return _build_plan(
        doc_sizes, weighting, budget, max_epochs, seed
    ).withColumnRenamed("id", id_column)


def mix_documents(
    documents: DataFrame,
    weighting: Weighting,
    size: Column,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Build the mix by the rules of ``plan_mix``, returning one row per sampled occurrence with its ``position``."""
    key_col, positions_col = (
        unique_column_name(documents, stem) for stem in ("key", "positions")
    )
    doc_key = F.struct(
        column(id_column).alias("id"),
        row_hash([source_column, text_column]).alias("content"),
    )
    doc_sizes = documents.select(
        doc_key.alias("id"), column(source_column).alias("source"), size.alias("size")
    )
    plan = _build_plan(
        doc_sizes, weighting, budget, max_epochs, seed, drawn_by="id.id"
    ).filter("taken > 0")
    sampled = plan.select(
        F.col("id").alias(key_col), F.col("positions").alias(positions_col)
    )
    # Matching the join key types exactly lets the join reuse the partitioning from dropDuplicates.
    deduped = documents.withColumn(
        key_col, doc_key.cast(sampled.schema[key_col].dataType)
    ).dropDuplicates([key_col])
    return (
        deduped.join(sampled, key_col)
        .withColumn("position", F.explode(positions_col))
        .drop(key_col, positions_col)
    )


def _build_plan(
    doc_sizes: DataFrame,
    weighting: Weighting,
    budget: int | None,
    max_epochs: int,
    seed: int,
    drawn_by: str = "id",
) -> DataFrame:
    if max_epochs < 1:
        raise ValueError("max_epochs must be at least 1")
    with workspace(doc_sizes.sparkSession, "mix") as store:
        shuffle_key = F.xxhash64(F.lit(seed), drawn_by)
        keyed = store(
            doc_sizes.withColumns(
                {"size": F.greatest("size", F.lit(0)).cast("long"), "draw": shuffle_key}
            )
        )
        sort_keys = ["source", "draw", "id", "size"]
        queued = store(
            with_prefix_sums(
                keyed, sort_keys, store, before=F.col("size"), row=F.lit(1)
            )
        )
        source_stats = store(
            queued.groupBy("source").agg(
                F.sum("size").alias("source_size"), F.min("before").alias("head")
            )
        )
        if budget is None:
            budget = source_stats.agg(F.sum("source_size")).first()[0] or 0
        sources = _with_targets(
            store(weighting(source_stats, store)), budget, max_epochs
        )
        entries = null_safe_join(
            queued,
            sources.select("source", "source_size", "head", "target"),
            ["source"],
        )
        per_epoch = entries.filter("size > 0 AND target > 0").withColumn(
            "epoch", F.explode(F.lit([*range(max_epochs)]))
        )
        finish_times = per_epoch.selectExpr(
            "row",
            "size",
            "(epoch * source_size + before - head + size) / target AS finish",
        )
        scheduled = with_prefix_sums(
            finish_times,
            ["finish", "row"],
            store,
            spent=F.col("size"),
            position=F.lit(1),
        )
        within_budget = scheduled.filter(F.col("spent") + F.col("size") / 2 <= budget)
        positions = within_budget.groupBy("row").agg(
            F.sort_array(F.collect_list("position")).alias("positions")
        )
        plan = entries.join(positions, "row", "left").selectExpr(
            "id",
            "source",
            "size",
            "source_size",
            "target",
            "coalesce(positions, array()) AS positions",
        )
        return materialise(plan, "mix-plan").withColumn(
            "taken", F.col("size") * F.size("positions")
        )


def _with_targets(sources: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` by water-filling.

    The allocation per unit of weight is raised until the uncapped sources cover the shortfall of the capped ones.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    capacity = F.col("source_size") * max_epochs
    level = 0.0
    while True:
        is_capped = capacity <= weight * level
        capped_size, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, capacity)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_level = (
            (budget - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn(
                "target", F.least(weight * level, capacity.cast("double"))
            )
        level = next_level
