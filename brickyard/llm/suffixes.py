"""Deduplicate long byte substrings using suffix arrays and longest previous factors (LPF)."""

from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from brickyard.llm.arrays import get_bytes_and_offsets, sliding_uint64, concat_ranges
from brickyard.llm.minimisers import Windows
from brickyard.llm.pieces import BUCKET_BYTES, Pieces, find_duplicate_spans
from brickyard.llm.spans import remaining_text, with_removed_spans


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    minimiser: int = 24,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs earlier in the corpus.

    Suffixes are bucketed by the ``minimiser`` of their first ``min_bytes`` bytes, so suffixes that
    share a prefix of that length end up in the same suffix array. A suffix whose LPF is at least
    ``min_bytes`` starts a duplicate; the first occurrence has no such match and is retained.

    Adds ``removed``, the merged spans as UTF-8 byte offsets, and ``kept_bytes``, which is binary
    because a span may split a character. Occurrences are ordered by document id, then by offset
    within the document; different texts with the same id are ordered by hash. Matches may overlap
    but never cross document boundaries. Identical rows do not count as duplicates of each other.
    Nothing is removed from null, empty or short texts, or from rows with a null id.
    """
    windows = Windows(min_bytes, min(minimiser, min_bytes), of_words=False)
    find_duplicates = partial(_find_repeated_substrings, depth=min_bytes)
    spans = find_duplicate_spans(
        docs, windows, find_duplicates, within_documents=True, bucket_bytes=bucket_bytes
    )
    return with_removed_spans(docs, spans).withColumn(
        "kept_bytes", remaining_text().cast("binary")
    )


def _find_repeated_substrings(pieces: Pieces, depth: int):
    data, offsets = get_bytes_and_offsets(pieces.contents)
    window_counts = pieces.heads["windows"]
    positions = concat_ranges(offsets[:-1], window_counts)
    is_duplicate = longest_previous_factors(data, positions, depth) >= depth
    piece_idx = np.repeat(np.arange(len(window_counts)), window_counts)[is_duplicate]
    starts = positions[is_duplicate] - offsets[piece_idx]
    return piece_idx, starts, starts + depth


def longest_previous_factors(
    data: np.ndarray, positions: np.ndarray, depth: int
) -> np.ndarray:
    """Return the length of each position's longest match at an earlier one, capped at ``depth``.

    ``positions`` must be ascending. The longest match is at the nearest smaller position on either
    side in suffix order.
    """
    prefixes = sliding_window_view(data, depth)
    order = suffix_array(data, positions, depth)
    sorted_prefixes = prefixes[positions[order]]
    prev_idx = previous_smaller(order)
    next_idx = len(order) - 1 - previous_smaller(order[::-1])[::-1]
    factors = np.empty(len(order), np.int64)
    factors[order] = np.maximum(
        *(_common_prefix_lengths(sorted_prefixes, idx) for idx in (prev_idx, next_idx))
    )
    return factors


def suffix_array(data: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """Return the indices that sort the suffixes at ``positions`` by their first ``depth`` bytes."""
    # Presorting on the first eight bytes as an integer is fast and speeds up the string merge sort.
    presort_order = np.argsort(sliding_uint64(data, ">u8")[positions].astype(np.uint64))
    prefixes = sliding_window_view(data, depth)[positions[presort_order]]
    return presort_order[np.argsort(prefixes.view(f"S{depth}").ravel(), kind="stable")]


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's nearest previous smaller value, or -1 if there is none.

    ``values`` must be distinct non-negative integers. A galloping search skips blocks of larger
    values, first doubling the block size and then halving it.
    """
    minima = np.concatenate(([-1], values))
    cursors = np.arange(len(values))

    def skip_block(rows: np.ndarray, block_minima: np.ndarray, size: int) -> np.ndarray:
        rows = rows[block_minima[cursors[rows]] > values[rows]]
        cursors[rows] -= size
        return rows

    levels, rows, size = [], cursors.copy(), 1
    while len(rows := skip_block(rows, minima, size)):
        levels.append((rows, minima, size))
        minima = np.concatenate(
            (minima[:size], np.minimum(minima[size:], minima[:-size]))
        )
        size *= 2
    for level in reversed(levels):
        skip_block(*level)
    return cursors - 1


def _common_prefix_lengths(prefixes: np.ndarray, other_idx: np.ndarray) -> np.ndarray:
    """Return each row's common prefix length with row ``other_idx``, or 0 if out of bounds."""
    mismatches = prefixes != prefixes.take(other_idx, axis=0, mode="clip")
    lengths = mismatches.argmax(axis=1)
    lengths[(lengths == 0) & ~mismatches[:, 0]] = prefixes.shape[1]
    return np.where((other_idx >= 0) & (other_idx < len(prefixes)), lengths, 0)
