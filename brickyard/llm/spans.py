"""Helpers for removing spans from documents. Spans are zero-based ``[start, end)`` intervals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from brickyard.functions.maps import bind
from brickyard.llm.corpus import text_or_empty, with_document_results


def span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def with_removed_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans and add them as a ``removed`` column.

    ``spans`` has ``document``, ``start`` and ``end`` columns. A document's spans may be duplicated
    or overlap, but none may be strictly contained in another.
    """
    sorted_spans = sort_array(collect_set(struct("start", "end")))
    removed = spans.groupBy("document").agg(
        bind(sorted_spans, _merge_spans).alias("removed")
    )
    return with_document_results(docs, removed).withColumn(
        "removed", coalesce("removed", array())
    )


def _merge_spans(spans: Column) -> Column:
    def has_gap(left: Column, right: Column) -> Column:
        return coalesce(left["end"] < right["start"], lit(True))

    first_spans = F.filter(
        spans, lambda current, i: has_gap(get(spans, i - 1), current)
    )
    last_spans = F.filter(spans, lambda current, i: has_gap(current, get(spans, i + 1)))
    return zip_with(first_spans["start"], last_spans["end"], span)


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after ``spans``. The first and last may be empty."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length)
    return zip_with(starts, ends, span)


def remaining_text() -> Column:
    """Return the text without its ``removed`` bytes (valid UTF-8 if no span splits a character)."""

    def remove_spans(content: Column) -> Column:
        retained_spans = complement_spans(col("removed"), F.length(content))
        parts = transform(
            retained_spans,
            lambda gap: substring(content, gap.start + 1, gap.end - gap.start),
        )
        return array_join(parts.cast("array<string>"), "")

    return bind(text_or_empty().cast("binary"), remove_spans)
