"""Flatten nested records with dynamic keys into wide tables."""

import json
from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    exists,
    explode,
    expr,
    flatten,
    from_json,
    lit,
    map_entries,
    map_keys,
    map_values,
    map_zip_with,
    posexplode,
    schema_of_variant,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType, MapType, StructType, VariantType

from brickyard.functions.maps import bind, zip_to_map
from brickyard.functions.variants import as_map, is_number
from brickyard.workspace import stage

# The map keys to expand into columns, each with the SQL type of its column.
Layout = dict[str, str]

# Column types for JSON values, ordered from narrowest to widest.
CELL_TYPES = ("bigint", "double", "string")

_LEVELS_PER_PASS = 4


class _Node(NamedTuple):
    name: str
    prefix: str
    sql: str
    data_type: DataType

    def child(self, key: str, sql: str, data_type: DataType) -> "_Node":
        return _Node(self.prefix + key, f"{self.prefix}{key}.", sql, data_type)


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)


def expand_map_to_columns(
    df: DataFrame, column: str, layout: Layout | None = None
) -> DataFrame:
    """Replace a map with one column per key in ``layout``, which is inferred if omitted."""
    layout = infer_layout(df, column) if layout is None else layout
    other_cols = [name for name in df.columns if name != column]
    aliases = [f"kept_{index}" for index in range(len(other_cols))]
    return (
        df.select(
            *map(_quote_identifier, other_cols),
            _values_in_order(col(_quote_identifier(column)), layout),
        )
        .toDF(*aliases, "cells")
        .selectExpr(
            *aliases,
            *[f"CAST(cells[{n}] AS {t})" for n, t in enumerate(layout.values())],
        )
        .toDF(*other_cols, *layout)
    )


def infer_layout(df: DataFrame, column: str) -> Layout:
    """Infer a map's sorted keys and their types. JSON values get the narrowest common type."""
    return infer_layouts(df, column, lit(0))[0]


def infer_layouts(
    df: DataFrame, column: str, group_key: Column
) -> dict[Hashable, Layout]:
    """Infer a map's layout for each value of ``group_key`` in a single pass over ``df``."""
    value_type = df.schema[column].dataType.valueType
    entries = df.select(group_key.alias("table"), explode(_quote_identifier(column)))
    if isinstance(value_type, VariantType):
        data_type = widest_type(type_rank(col("value")))
    else:
        data_type = lit(value_type.simpleString())
    layouts = defaultdict(dict)
    for group, key, inferred_type in sorted(
        entries.groupBy("table", "key").agg(data_type).collect()
    ):
        layouts[group][key] = inferred_type
    return layouts


def type_rank(value: Column) -> Column:
    """Return the ``CELL_TYPES`` index of a JSON value's narrowest type, or null for JSON null."""
    variant_type = schema_of_variant(value)
    return (
        when(variant_type == "BIGINT", 0)
        .when(is_number(value), 1)
        .when(variant_type != "VOID", 2)
    )


def widest_type(rank: Column) -> Column:
    return lit(list(CELL_TYPES))[coalesce(F.max(rank), lit(len(CELL_TYPES) - 1))]


def flatten_nested(
    df: DataFrame, prefixes: Mapping[str, str] | None = None
) -> DataFrame:
    """Flatten structs and maps into columns named by dotted path, leaving arrays unchanged.

    ``prefixes`` overrides the default ``<column>.`` prefix for the given columns.
    Collecting map keys requires a pass over ``df``, so stage it first if it is costly to compute.
    """
    prefixes = {name: f"{name}." for name in df.columns} | dict(prefixes or {})
    aliases = (f"column_{index}" for index in count())
    nodes = [
        _Node(f.name, prefixes[f.name], next(aliases), f.dataType) for f in df.schema
    ]
    df, nodes = df.toDF(*[node.sql for node in nodes]), _flatten_structs(nodes)
    while map_exprs := [
        node.sql for node in nodes if isinstance(node.data_type, MapType)
    ]:
        keys = dict(zip(map_exprs, _collect_map_keys(df, map_exprs), strict=True))
        array_cols = dict(zip(map_exprs, aliases, strict=False))
        df = df.withColumns(
            {
                array_cols[sql]: _values_in_order(expr(sql), keys[sql])
                for sql in map_exprs
            }
        )
        expanded = []
        for node in nodes:
            if node.sql not in keys:
                expanded.append(node)
            for index, key in enumerate(keys.get(node.sql, ())):
                sql = f"{array_cols[node.sql]}[{index}]"
                expanded.append(node.child(key, sql, node.data_type.valueType))
        nodes = _flatten_structs(expanded)
    return df.selectExpr(*[node.sql for node in nodes]).toDF(
        *[node.name for node in nodes]
    )


def _flatten_structs(nodes: Iterable[_Node]) -> list[_Node]:
    flattened = []
    for node in nodes:
        if isinstance(node.data_type, StructType):
            flattened += _flatten_structs(
                node.child(
                    field.name,
                    f"{node.sql}.{_quote_identifier(field.name)}",
                    field.dataType,
                )
                for field in node.data_type
            )
        else:
            flattened.append(node)
    return flattened


def _collect_map_keys(df: DataFrame, map_exprs: list[str]) -> list[list[str]]:
    key_arrays = posexplode(array(*[map_keys(expr(sql)) for sql in map_exprs])).alias(
        "map", "keys"
    )
    distinct_keys = df.select(key_arrays).select("map", explode("keys")).distinct()
    keys = [[] for _ in map_exprs]
    for index, key in sorted(distinct_keys.collect()):
        keys[index].append(key)
    return keys


def _values_in_order(mapping: Column, keys: Iterable[str]) -> Column:
    """Return the map's values for ``keys`` in one pass, avoiding a map scan per column."""
    key_map = from_json(lit(json.dumps(dict.fromkeys(keys, 0))), "map<string,int>")
    return map_values(map_zip_with(key_map, mapping, lambda key, _, value: value))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def extract_json_leaves(
    df: DataFrame, document: Column, keep_cols: Sequence[Column | str]
) -> DataFrame:
    """Return ``keep_cols`` and ``leaves``, an array of a JSON object's dotted paths and values.

    Objects are expanded to any depth; all other values are leaves. The result is staged. Only
    records that are still nested get another pass, and each pass expands more levels than the last.
    """

    def get_children(leaf: Column) -> Column:
        return transform(
            map_entries(as_map(leaf.value)),
            lambda entry: struct(
                concat_ws(".", leaf.path, entry.key).alias("path"),
                entry.value.alias("value"),
            ),
        )

    expanded = flatten(
        transform("leaves", lambda leaf: coalesce(get_children(leaf), array(leaf)))
    )
    is_nested = exists("leaves", lambda leaf: as_map(leaf.value).isNotNull())
    root = struct(lit(None).cast("string").alias("path"), document.alias("value"))
    df = df.select(*keep_cols, array(root).alias("leaves"))
    flattened_dfs = []
    while not flattened_dfs or df.count():
        for _ in range(_LEVELS_PER_PASS * (len(flattened_dfs) + 1)):
            df = df.withColumn("leaves", expanded)
        df = stage(df.withColumn("nested", is_nested))
        flattened_dfs.append(df.where("NOT nested"))
        df = df.where("nested")
    return union_batches(*flattened_dfs).drop("nested")


def leaves_to_map(leaves: Column) -> Column:
    """Convert leaves to a map keyed by path, keeping the last value for duplicate paths."""
    return bind(leaves, lambda entries: zip_to_map(entries["path"], entries["value"]))
