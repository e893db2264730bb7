"""Deduplicate blocks of lines across a corpus using content-defined chunking."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    flatten,
    get,
    inline_outer,
    lit,
    octet_length,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from brickyard.functions.maps import bind
from brickyard.llm.corpus import (
    WORD,
    slice_array,
    select_keyed_texts,
    materialize,
    text_or_empty,
)
from brickyard.llm.spans import complement_spans, span, with_removed_spans
from brickyard.operators.keyed import screen


def remove_repeated_lines(
    docs: DataFrame, window: int = 2, divisor: int = 2, min_bytes: int = 32
) -> DataFrame:
    """Remove each chunk of lines that exactly duplicates an earlier chunk in any document.

    Chunks end where the rolling hash of the last ``window`` lines is a multiple of ``divisor``,
    so a block is chunked the same way wherever it appears. Only chunks with at least ``min_bytes``
    bytes and two non-blank lines are considered. Hashes are counted first, and chunks with a
    duplicate hash are then compared by content.

    Adds ``removed``, the maximal removed spans as zero-based line numbers, and ``kept_text``. Lines
    are split on line feeds. The occurrence with the smallest id and line number is kept; different
    texts with the same id are ordered by hash, and identical rows are not deduplicated against each
    other. Nothing is removed from null, empty or single-line texts, or from rows with a null id.
    """
    chunks = split_line_chunks(docs.where(col("doc_id").isNotNull()), window, divisor)
    chunks = chunks.where(
        (col("worded_lines") > 1) & (octet_length("content") >= min_bytes)
    )
    chunks = chunks.select(
        struct("document", "start", "end").alias("place"),
        xxhash64("content").alias("digest"),
        "content",
    )
    duplicate_digests = chunks.groupBy("digest").count().where("count > 1")
    candidates = materialize(screen(chunks, duplicate_digests, ["digest"])[0])
    first_occurrences = candidates.groupBy("digest", "content").agg(
        F.min("place").alias("place")
    )
    # Join on position to avoid skew: joining on content sends all copies of a chunk to one task.
    duplicates = candidates.select("place").join(
        first_occurrences, "place", "left_anti"
    )
    annotated = with_removed_spans(docs, duplicates.select("place.*"))
    return annotated.withColumn(
        "kept_text", bind(split(text_or_empty(), "\n"), _join_remaining_lines)
    )


def split_line_chunks(docs: DataFrame, window: int = 2, divisor: int = 2) -> DataFrame:
    """Split each document into content-defined chunks of lines, one row per chunk.

    Returns ``document``, the ``start`` and ``end`` line numbers, ``content`` and ``worded_lines``,
    the number of non-blank lines.
    """
    if not 1 <= window < 64 or divisor < 2:
        raise ValueError(
            "The window must have 1 to 63 lines, and the divisor must be 2 or more"
        )

    def build_chunk_struct(lines: Column, chunk: Column) -> Column:
        chunk_lines = _slice_lines(lines, chunk)
        return struct(
            chunk["start"].alias("start"),
            chunk["end"].alias("end"),
            array_join(chunk_lines, "\n").alias("content"),
            size(F.filter(chunk_lines, lambda line: line.rlike(WORD))).alias(
                "worded_lines"
            ),
        )

    def build_chunks(lines: Column) -> Column:
        hashes = transform(lines, lambda line: xxhash64(line))
        boundary_flags = bind(
            hashes, lambda line_hashes: _boundary_flags(line_hashes, window, divisor)
        )
        return transform(
            bind(boundary_flags, _chunk_spans),
            lambda chunk: build_chunk_struct(lines, chunk),
        )

    chunks = bind(split("text", "\n"), build_chunks)
    return select_keyed_texts(docs).select("document", inline_outer(chunks))


def _boundary_flags(hashes: Column, window: int, divisor: int) -> Column:
    """Flag each line where the rolling cyclic polynomial hash is a multiple of ``divisor``."""

    def compute_rolling_hash(line_idx: Column) -> Column:
        rotated_hashes = []
        for lag in range(window):
            value = coalesce(get(hashes, line_idx - lag), lit(0))
            rotated_hashes.append(
                shiftleft(value, lag).bitwiseOR(shiftrightunsigned(value, -lag))
            )
        return reduce(lambda left, right: left.bitwiseXOR(right), rotated_hashes)

    return transform(
        hashes, lambda _, line_idx: compute_rolling_hash(line_idx) % divisor == 0
    )


def _chunk_spans(marks: Column) -> Column:
    """Split after the first line of each flagged run, unless that creates a single-line chunk."""
    num_lines = size(marks)

    def is_boundary(line_idx: Column) -> Column:
        return (
            (line_idx > 1)
            & (line_idx < num_lines - 1)
            & get(marks, line_idx - 1)
            & ~get(marks, line_idx - 2)
        )

    return bind(
        F.filter(sequence(lit(1), num_lines), is_boundary),
        lambda boundaries: zip_with(
            array_prepend(boundaries, 0), array_append(boundaries, num_lines), span
        ),
    )


def _slice_lines(lines: Column, line_span: Column) -> Column:
    return slice_array(lines, line_span["start"], line_span["end"] - line_span["start"])


def _join_remaining_lines(lines: Column) -> Column:
    remaining_blocks = transform(
        complement_spans(col("removed"), size(lines)),
        lambda gap: _slice_lines(lines, gap),
    )
    return array_join(flatten(remaining_blocks), "\n")
