"""Helpers for map columns keyed by labels extracted from pages."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    concat,
    create_map,
    element_at,
    least,
    lit,
    map_filter,
    map_from_arrays,
    map_zip_with,
    reverse,
    struct,
    transform,
    transform_keys,
    when,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would inline it at every use."""
    return transform(array(value), lambda bound: func(bound))[0]


def zip_to_map(keys: Column, values: Column) -> Column:
    """Zip two arrays into a map, dropping unpaired elements and keeping the last value per key."""

    def build_map(arrays: Column) -> Column:
        length = least(array_size(arrays["keys"]), array_size(arrays["values"]))
        keys = F.slice(arrays["keys"], 1, length)
        values = F.slice(arrays["values"], 1, length)
        distinct_keys = array_distinct(keys)
        last_values = transform(
            distinct_keys,
            lambda key: element_at(
                values, -array_position(reverse(keys), key).cast("int")
            ),
        )
        all_unique = array_size(distinct_keys) == length
        return map_from_arrays(
            distinct_keys, when(all_unique, values).otherwise(last_values)
        )

    return bind(struct(keys.alias("keys"), values.alias("values")), build_map)


def merge_maps(*maps: Column) -> Column:
    """Merge maps of one type, keeping the last non-null value per key. Null maps are skipped."""

    def merge(left: Column, right: Column) -> Column:
        return map_zip_with(left, right, lambda _, old, new: coalesce(new, old))

    return reduce(merge, [coalesce(mapping, create_map()) for mapping in maps])


def drop_null_values(mapping: Column | str) -> Column:
    """Drop map entries with null values, which are treated as missing labels."""
    return map_filter(mapping, lambda _, value: value.isNotNull())


def prefix_keys(mapping: Column | str, prefix: str) -> Column:
    return transform_keys(mapping, lambda key, _: concat(lit(prefix), key))
