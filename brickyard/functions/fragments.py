"""Helpers for arrays of text fragments that make up one page value. Null elements are ignored."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_remove,
    coalesce,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    regexp_replace,
    replace,
    schema_of_variant,
    when,
)

# Possessive quantifiers let the JVM match cells of any length without deep recursion.
_QUOTED = r"""(?:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')"""
_LIST_CELL = rf"(?s)\A\[ *+(?:{_QUOTED} *+(?:, *+{_QUOTED} *+)*+)?\]\z"

# Convert Python repr escapes to JSON escapes, in this order: an escaped backslash, a two-digit
# hex escape, an escaped single quote, and a literal backslash that starts no valid escape.
_JSON_ESCAPES = (
    (r"\\\\", r"\\u005c"),
    (r"\\x(\p{XDigit}{2})", r"\\u00$1"),
    (r"\\'", r"\\u0027"),
    (r'\\(?!["/bfnrt]|u\p{XDigit}{4})', r"\\u005c"),
)
_LENIENT_JSON = {"allowSingleQuotes": "true", "allowUnquotedControlChars": "true"}


def get_fragment(fragments: Column, position: int = 1) -> Column:
    """Return the fragment at a 1-based position, skipping nulls, or null if out of range."""
    if position == 1:
        # array_except also deduplicates, but unlike array_compact it supports codegen.
        return coalesce(get(fragments, 0), get(array_except(fragments, lit([None])), 0))
    return get(array_compact(fragments), position - 1)


def one_line(fragments: Column | str) -> Column:
    """Format fragments for publishing by joining them with ', ' and removing line feeds."""
    return replace(array_join(fragments, ", "), lit("\n"))


def cell_fragments(cell: Column) -> Column:
    """Parse a CSV cell containing a JSON array, a Python list repr or a plain value.

    Anything other than a complete list of quoted strings becomes a single fragment. An empty cell
    becomes an empty array.
    """
    json_text = cell
    for pattern, replacement in _JSON_ESCAPES:
        json_text = regexp_replace(json_text, pattern, replacement)
    return (
        when(
            cell.rlike(_LIST_CELL), from_json(json_text, "array<string>", _LENIENT_JSON)
        )
        .when(cell == "", array())
        .when(cell.isNotNull(), array(cell))
    )


def parse_json_fragments(value: Column) -> Column:
    """Parse a JSON string or array of strings into fragments.

    An empty string becomes an empty array. Any other type of value becomes null.
    """
    schema = schema_of_variant(value)
    items = value.try_cast("array<string>")
    return when(schema == "STRING", array_remove(array(value.cast("string")), "")).when(
        schema.isin("ARRAY<STRING>", "ARRAY<VOID>") & forall(items, isnotnull), items
    )
