"""Strictly typed accessors for JSON variants. Spark's casts would coerce "5" to 5 and 5 to "5"."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    concat,
    length,
    lit,
    schema_of_variant,
    substring,
    to_json,
    transform,
    try_variant_get,
    when,
)


def get_path(value: Column | str, *keys: str) -> Column:
    """Return the nested value at the path given by ``keys``, or null if the path does not exist."""
    return try_variant_get(
        value, "$" + "".join(f'["{key}"]' for key in keys), "variant"
    )


def is_number(value: Column) -> Column:
    return schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")


def as_text(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_number(value: Column) -> Column:
    """Return the value as a double if it is a JSON number, otherwise null."""
    return when(is_number(value), value.try_cast("double"))


def as_map(value: Column) -> Column:
    """Return the value as a map if it is a JSON object, otherwise null."""
    return value.try_cast("map<string,variant>")


def merge_to_json(*columns: Column) -> Column:
    """Merge struct and map columns, with any value types, into a single JSON object string."""
    json_strings = [to_json(column, {"ignoreNullFields": "true"}) for column in columns]
    members = transform(
        array(*json_strings), lambda text: substring(text, 2, length(text) - 2)
    )
    return concat(lit("{"), array_join(array_remove(members, ""), ","), lit("}"))
