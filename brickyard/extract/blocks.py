"""Extraction helpers shared by flat pages and complex pages."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import map_from_arrays

from brickyard.operators.elements import (
    Capture,
    Count,
    Field,
    First,
    Labelled,
    Record,
    extract_fields,
)
from brickyard.operators.validation import first_failure_reason


def first_missing_block(**selectors: str) -> Field:
    """Build a field with the name of the first unmatched selector, or null if all match."""
    return Field(
        Record(**{reason: Count(selector) for reason, selector in selectors.items()}),
        lambda counts: first_failure_reason(
            {reason: counts[reason] == 0 for reason in selectors}
        ),
    )


def labelled_values(
    block_selector: str,
    label_selector: str,
    value_selector: str,
    capture: Capture,
    decode_values: Callable[[Column], Column] = lambda values: values,
) -> Field:
    """Map unstripped labels to values, paired by position within the first matching block."""
    return Field(
        First(block_selector, Labelled(label_selector, value_selector, capture)),
        lambda pairs: map_from_arrays(pairs["label"], decode_values(pairs["value"])),
    )


def extract_fetch_fields(fetches: DataFrame, **fields: Field) -> DataFrame:
    """Extract the given fields for each ``fetch_id``. Timed-out fetches produce nulls."""
    return extract_fields(fetches.select("fetch_id", "html"), fields)
