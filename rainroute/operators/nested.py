"""Flattening of arbitrarily nested columns."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructType

from rainroute.functions.columns import quoted

FieldPath = tuple[str, ...]


def flatten_structs(df: DataFrame) -> DataFrame:
    """Flatten the schema to one column per leaf field, in depth-first order, preserving the row count.

    A leaf inside an array of structs becomes an array with one element per struct. Maps and other arrays are treated
    as leaves. Each column uses its leaf name if that is unique, otherwise its full path joined by underscores.
    """
    paths = _leaf_paths(df.schema)
    leaf_exprs = (
        _extract_field_sql(quoted(root), df.schema[root].dataType, subpath)
        for root, *subpath in paths
    )
    return df.selectExpr(
        *(
            f"{expr} AS {quoted(name)}"
            for expr, name in zip(leaf_exprs, _unique_column_names(paths))
        )
    )


def _leaf_paths(schema: StructType) -> list[FieldPath]:
    paths = []
    stack: list[tuple[FieldPath, DataType]] = [((), schema)]
    while stack:
        match stack.pop():
            case path, StructType(fields=fields) | ArrayType(
                elementType=StructType(fields=fields)
            ):
                stack.extend(
                    ((*path, field.name), field.dataType) for field in reversed(fields)
                )
            case path, _:
                paths.append(path)
    return paths


def _extract_field_sql(expr: str, data_type: DataType, path: Sequence[str]) -> str:
    """Build a SQL expression that extracts the field at ``path`` from ``expr``."""
    if not path:
        return expr
    if isinstance(data_type, ArrayType):
        element = f"element{len(path)}"
        return f"transform({expr}, {element} -> {_extract_field_sql(element, data_type.elementType, path)})"
    return _extract_field_sql(
        f"{expr}.{quoted(path[0])}", data_type[path[0]].dataType, path[1:]
    )


def _unique_column_names(paths: Sequence[FieldPath]) -> list[str]:
    """Generate column names that are unique under Spark's case-insensitive resolution.

    A joined path that collides with another name gets a numeric suffix.
    """
    leaf_counts = Counter(path[-1].lower() for path in paths)
    used_names = {leaf for leaf, count in leaf_counts.items() if count == 1}
    names = []
    for path in paths:
        name = path[-1]
        if leaf_counts[name.lower()] > 1:
            name, suffix = "_".join(path), 1
            while name.lower() in used_names:
                suffix += 1
                name = "_".join((*path, str(suffix)))
            used_names.add(name.lower())
        names.append(name)
    return names
