"""Generate valid, unique Latin column names from Russian labels."""

import re
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby, tee
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    expr,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sequence,
)

from brickyard.functions.text import TRANSLITERATION, ascii_lower, transliterate
from brickyard.operators.keyed import join_with_adaptive_skew
from brickyard.operators.reshape import Layout, expand_map_to_columns
from brickyard.workspace import checkpoint

# Pickle this module by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TO_LATIN = str.maketrans(TRANSLITERATION)
_INVALID_CHARS_PATTERN = "[^A-Za-z0-9_]+"


def latin_name(key: str) -> str:
    """Transliterate ``key`` and replace each run of invalid column name characters with '_'."""
    return re.sub(_INVALID_CHARS_PATTERN, "_", key.translate(_TO_LATIN)) or "_"


def generate_unique_names(keys: Iterable[str]) -> Iterator[str]:
    """Yield a unique column name for each key, in input order.

    Case-insensitive collisions get the first available suffix: _2, _3, ...
    """
    used_names = set()
    suffixes = defaultdict(lambda: 1)
    for key in keys:
        name = base_name = latin_name(key)
        while name.lower() in used_names:
            suffixes[base_name.lower()] += 1
            name = f"{base_name}_{suffixes[base_name.lower()]}"
        used_names.add(name.lower())
        yield name


def transliterate_columns(df: DataFrame, stable: Sequence[str] = ()) -> DataFrame:
    """Transliterate all column names, resolving collisions in code point order.

    The ``stable`` columns take priority, so a new label cannot claim a name that consumers rely on.
    """
    keys = df.columns
    sorted_indices = sorted(
        range(len(keys)), key=lambda i: (keys[i] not in stable, keys[i])
    )
    names = dict(
        zip(
            sorted_indices,
            generate_unique_names(keys[i] for i in sorted_indices),
            strict=True,
        )
    )
    return df.toDF(*[names[i] for i in range(len(keys))])


def expand_cells_to_columns(
    records: DataFrame, layout: Layout | None = None
) -> DataFrame:
    """Replace the ``cells`` map with one column per key. Existing columns have naming priority."""
    wide = expand_map_to_columns(records, "cells", layout)
    return wide.toDF(*generate_unique_names(wide.columns))


def assign_column_names(keys: DataFrame, scope: str) -> DataFrame:
    """Assign a unique ``column_name`` to each distinct ``source_key`` within a ``scope``.

    A key can only collide if several keys map to its name, or to that name with some numeric
    suffixes removed. Only those keys are named sequentially, and each collision group (``family``)
    is resolved independently.
    """
    sanitized_name = regexp_replace(
        transliterate("source_key"), rf"{_INVALID_CHARS_PATTERN}|\A\z", "_"
    )
    keys = checkpoint(
        keys.select(scope, "source_key", sanitized_name.alias("column_name")).distinct()
    )
    lower_name = ascii_lower("column_name")
    collisions = (
        keys.groupBy(scope, lower_name.alias("stem")).count().where("count > 1")
    )
    num_suffixes = regexp_count(
        regexp_extract(lower_name, r"(?:_[0-9]+)++\z", 0), lit("_")
    )
    num_parts = regexp_count(lower_name, lit("_")) + 1
    stems = keys.withColumn(
        "parts", explode(sequence(num_parts - num_suffixes, num_parts))
    ).withColumn(
        "stem", call_function("substring_index", lower_name, lit("_"), col("parts"))
    )
    grouped_keys = (
        join_with_adaptive_skew(stems, collisions, [scope, "stem"])
        .groupBy(*keys.columns)
        .agg(expr("min(stem) FILTER (WHERE count > 1) AS family"))
    )

    def iter_named_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (scope_value, _), members in groupby(rows, itemgetter(scope, "family")):
            source_keys, keys_to_name = tee(member["source_key"] for member in members)
            for key, name in zip(
                source_keys, generate_unique_names(keys_to_name), strict=True
            ):
                yield {scope: scope_value, "source_key": key, "column_name": name}

    def resolve_collisions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(
            pa.RecordBatch.from_pylist, batched(iter_named_rows(batches), 10_000)
        )

    return (
        grouped_keys.where("family IS NOT NULL")
        .repartition(scope, "family")
        .sortWithinPartitions(scope, "family", "source_key")
        .mapInArrow(
            resolve_collisions, f"{scope} string, source_key string, column_name string"
        )
        .union(grouped_keys.where("family IS NULL").drop("family"))
    )
