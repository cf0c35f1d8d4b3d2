"""Key uniqueness and referential integrity checks for staged star schemas. The warehouse enforces neither."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainroute.functions.columns import alias_columns
from rainroute.functions.stats import total
from rainroute.sources.staged_lines import (
    is_accepted,
    typed_field_expressions,
    with_fields,
)

_FOREIGN_KEYS = ("date", "origin", "dest", "route")


def check_star_integrity(validated_lines: DataFrame) -> DataFrame:
    """Count each run's fact rows that have a duplicate key or a foreign key missing from that run's dimensions.

    Each accepted line is exploded into the keys it references or defines. Aggregating by key then covers every check
    in a single scan, without a join.
    """
    fact = typed_field_expressions("final_dataset")
    schedule = typed_field_expressions("flights")
    faa = typed_field_expressions("airports")["faa"]
    keys_by_table = {
        "final_dataset": [
            _key_struct_sql("key", fact["fl_date"], fact["origin"], fact["dest"]),
            _key_struct_sql("date", day=fact["fl_date"]),
            _key_struct_sql("origin", origin=fact["origin"]),
            _key_struct_sql("dest", dest=fact["dest"]),
            _key_struct_sql("route", origin=fact["origin"], dest=fact["dest"]),
        ],
        "flights": [
            _key_struct_sql("route", origin=schedule["origin"], dest=schedule["dest"])
        ],
        "dates": [
            _key_struct_sql("date", day=typed_field_expressions("dates")["fl_date"])
        ],
        "airports": [
            _key_struct_sql("origin", origin=faa),
            _key_struct_sql("dest", dest=faa),
        ],
    }
    when_clauses = " ".join(
        f"WHEN '{table}' THEN array({', '.join(keys)})"
        for table, keys in keys_by_table.items()
    )
    line_keys = F.when(is_accepted(), F.expr(f"CASE target_table {when_clauses} END"))
    key_counts = (
        with_fields(validated_lines)
        .select(
            "run_id",
            F.expr("target_table = 'final_dataset' AS is_fact"),
            F.inline_outer(line_keys),
        )
        .groupBy("run_id", "kind", "day", "origin", "dest")
        .agg(
            F.count_if("is_fact").alias("uses"),
            F.count_if(~F.col("is_fact") & F.col("filled")).alias("definitions"),
        )
    )
    kind = F.col("kind")
    uses = F.col("uses")
    definitions = F.col("definitions")
    orphans = {
        f"unknown_{name}": total(F.when((kind == name) & (definitions == 0), uses))
        for name in _FOREIGN_KEYS
    }
    return key_counts.groupBy("run_id").agg(
        total(F.when(kind == "key", uses)).alias("fact_rows"),
        total(F.when(kind == "key", uses - 1)).alias("repeated_keys"),
        *alias_columns(orphans),
        F.count_if((kind == "origin") & (definitions > 1)).alias("shared_codes"),
    )


def _key_struct_sql(
    kind: str,
    day: str | None = None,
    origin: str | None = None,
    dest: str | None = None,
) -> str:
    """Build the SQL struct for a key of up to three parts.

    ``filled`` is true when all supplied parts are non-null. Only then does the key count as a dimension entry.
    """
    not_null_sql = " AND ".join(
        f"{part} IS NOT NULL" for part in (day, origin, dest) if part
    )
    return f"""struct('{kind}' AS kind, date({day or "NULL"}) AS day, string({origin or "NULL"}) AS origin,
        string({dest or "NULL"}) AS dest, {not_null_sql} AS filled)"""
