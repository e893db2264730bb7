"""Deduplicate passages across documents using super-k-mer partitioning."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from brickyard.llm.arrays import (
    doubling_steps,
    get_bytes_and_offsets,
    concat_ranges,
    word_bounds,
)
from brickyard.llm.minimisers import Windows
from brickyard.llm.pieces import BUCKET_BYTES, Pieces, find_duplicate_spans
from brickyard.llm.spans import remaining_text, with_removed_spans


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    minimiser: int = 6,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller id.

    Consecutive windows that share a minimiser (``minimiser`` words long) are shuffled to its bucket
    as one string. Each bucket sorts its windows word by word, so hash collisions cannot cause
    false matches.

    Adds ``removed``, the removed spans as UTF-8 byte offsets, and ``kept_text``, which preserves
    the original whitespace. Duplicates are detected on the input text, before any removal. Repeats
    within a document or between rows with the same id are retained. Nothing is removed from null,
    empty or short texts, or from rows with a null id.
    """
    windows = Windows(window, min(minimiser, window), of_words=True)
    find_duplicates = partial(_find_cross_document_duplicates, width=window)
    spans = find_duplicate_spans(
        docs,
        windows,
        find_duplicates,
        within_documents=False,
        bucket_bytes=bucket_bytes,
    )
    return with_removed_spans(docs, spans).withColumn("kept_text", remaining_text())


def rank_windows(word_ids: np.ndarray, width: int) -> np.ndarray:
    """Return the dense rank of each window of ``width`` words, computed by prefix doubling."""
    ranks = word_ids.astype(np.int64)
    for step in doubling_steps(width):
        _, ranks = np.unique(ranks[:-step] << 32 | ranks[step:], return_inverse=True)
    return ranks


def _find_cross_document_duplicates(pieces: Pieces, width: int):
    words = pc.ascii_split_whitespace(pieces.contents.view(pa.large_string()))
    window_counts = pieces.heads["windows"]
    piece_idx = np.repeat(np.arange(len(window_counts)), window_counts)
    first_word = concat_ranges(words.offsets.to_numpy()[:-1], window_counts)
    ranks = rank_windows(words.values.dictionary_encode().indices.to_numpy(), width)[
        first_word
    ]

    doc_ids = pieces.heads["doc_id"][piece_idx]
    min_doc_ids = np.full(len(words.values), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, ranks, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[ranks]

    data, offsets = get_bytes_and_offsets(pieces.contents)
    starts, ends = word_bounds(data, offsets)
    piece_idx = piece_idx[is_duplicate]
    first_word = first_word[is_duplicate]
    return (
        piece_idx,
        starts[first_word] - offsets[piece_idx],
        ends[first_word + width - 1] - offsets[piece_idx],
    )
