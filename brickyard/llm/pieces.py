"""Co-locate identical windows of a corpus without shuffling each window individually.

A piece is the text of consecutive windows that share a minimiser. It is shuffled once, to that
minimiser's bucket, serialized and compressed with the batch's other pieces for the same bucket.
The bucket count scales with the corpus. Skew is limited in two ways: only the first of a batch's
identical pieces goes to the minimiser's bucket, and common n-grams are avoided as minimisers.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from brickyard.llm.arrays import (
    get_bytes_and_offsets,
    counts_to_offsets,
    run_starts,
    mix64,
    split_text_batches,
)
from brickyard.llm.corpus import select_keyed_texts, count_text_bytes
from brickyard.llm.minimisers import Windows, find_common_ngrams, minimiser_runs

BUCKET_BYTES = 32 << 20
# A shuffle cannot have millions of partitions, so above this limit tasks process multiple buckets.
MAX_TASKS = 1 << 17

_BATCH_BYTES = 4 << 20
_GROUP_WINDOWS = 1 << 14
# As a minimiser, an n-gram in this many documents would add several megabytes to one bucket.
_COMMON_NGRAM_DOCUMENTS = 10_000

_POSITION_FIELDS = ("doc_id", "text_hash", "start")
# Piece header, with offsets in bytes. Duplicates (``is_copy``) are shuffled without their text.
_HEADER_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("text_hash", "<i8"),
        ("start", "<i4"),
        ("end", "<i4"),
        ("minimiser", "<u4"),
        ("windows", "u1"),
        ("periodic", "?"),
        ("is_copy", "?"),
    ]
)


class Pieces(NamedTuple):
    heads: np.ndarray
    contents: pa.LargeBinaryArray

    def take(self, indices: np.ndarray) -> "Pieces":
        return Pieces(self.heads[indices], self.contents.take(indices))


# Takes pieces in corpus order; returns the piece index and byte range of each window to remove.
DuplicateFinder = Callable[[Pieces], tuple[np.ndarray, np.ndarray, np.ndarray]]


def find_duplicate_spans(
    docs: DataFrame,
    windows: Windows,
    finder: DuplicateFinder,
    within_documents: bool,
    bucket_bytes: int,
) -> DataFrame:
    """Return ``document``, ``start`` and ``end`` for byte spans whose windows all occur earlier.

    An earlier occurrence is one in a document with a smaller id or, if ``within_documents`` is set,
    at any preceding position in corpus order. Rows without an id cannot be ordered and are skipped.
    """
    spark = docs.sparkSession
    texts = (
        select_keyed_texts(docs)
        .select("document.*", "text")
        .where("doc_id IS NOT NULL")
    )
    n_buckets = max(
        math.ceil(count_text_bytes(docs) * windows.expansion / bucket_bytes),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    common_ngrams = spark.sparkContext.broadcast(
        find_common_ngrams(texts, windows, _COMMON_NGRAM_DOCUMENTS)
    )

    def partition_pieces(batches):
        for batch in split_text_batches(batches, _BATCH_BYTES):
            pieces, bucket_keys = _split_into_pieces(
                batch, windows, common_ngrams.value
            )
            pieces = _mark_duplicate_pieces(pieces, within_documents)
            yield _serialize_pieces(
                pieces,
                _route_duplicates_by_document(pieces.heads, bucket_keys) % n_buckets,
            )

    def search_buckets(batches):
        for _, bucket_batches in groupby(
            _split_by_bucket(batches), lambda b: b["bucket"][0].as_py()
        ):
            yield from _search(
                bucket_batches, finder, within_documents, limit=2 * bucket_bytes
            )

    return (
        texts.mapInArrow(partition_pieces, "bucket int, heads binary, contents binary")
        .repartitionById(min(n_buckets, MAX_TASKS), "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(search_buckets, "doc_id long, text_hash long, start int, end int")
        .select(struct("doc_id", "text_hash").alias("document"), "start", "end")
    )


def _split_into_pieces(
    batch: pa.RecordBatch, windows: Windows, is_common: np.ndarray
) -> tuple[Pieces, np.ndarray]:
    """Split a batch's distinct documents into pieces and return them with their bucket keys."""
    doc_keys = np.stack(
        [batch[name].to_numpy() for name in ("doc_id", "text_hash")], axis=1
    )
    doc_keys, indices = np.unique(doc_keys, axis=0, return_index=True)
    data, offsets = get_bytes_and_offsets(batch["text"].take(indices))
    symbols = windows.symbols(data, offsets)
    runs = minimiser_runs(symbols, windows, is_common)
    starts, ends = symbols.byte_bounds(
        runs.first, runs.first + runs.count + windows.width - 1
    )
    hashes = mix64(mix64(runs.minimiser))

    heads = np.zeros(len(starts), _HEADER_DTYPE)
    heads["doc_id"], heads["text_hash"] = doc_keys[runs.row].T
    heads["start"], heads["end"] = starts - offsets[runs.row], ends - offsets[runs.row]
    heads["minimiser"], heads["windows"], heads["periodic"] = (
        hashes,
        runs.count,
        runs.periodic,
    )
    data = data.tobytes()
    contents = [
        data[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]
    return Pieces(heads, pa.array(contents, pa.large_binary())), hashes >> np.uint64(32)


def _mark_duplicate_pieces(pieces: Pieces, within_documents: bool) -> Pieces:
    """Flag exact duplicates of earlier pieces and drop their contents."""
    heads = pieces.heads.copy()
    content_ids = pieces.contents.dictionary_encode().indices.to_numpy()
    order = _corpus_order(heads)
    _, first_indices = np.unique(content_ids[order], return_index=True)
    earliest = order[first_indices][content_ids]
    for field in _POSITION_FIELDS if within_documents else ["doc_id"]:
        heads["is_copy"] |= heads[field] != heads[field][earliest]
    data, _ = get_bytes_and_offsets(pieces.contents.filter(~heads["is_copy"]))
    return _build_pieces(heads, data)


def _route_duplicates_by_document(
    heads: np.ndarray, bucket_keys: np.ndarray
) -> np.ndarray:
    """Partition known duplicates by document to avoid skew; they need no further comparison."""
    doc_hashes = mix64(heads["doc_id"].astype(np.uint64)) >> np.uint64(32)
    return np.where(heads["is_copy"], doc_hashes, bucket_keys)


def _corpus_order(heads: np.ndarray) -> np.ndarray:
    return np.lexsort([heads[field] for field in reversed(_POSITION_FIELDS)])


def _build_pieces(heads: np.ndarray, data) -> Pieces:
    offsets = counts_to_offsets(
        np.where(heads["is_copy"], 0, heads["end"] - heads["start"])
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return Pieces(heads, pa.Array.from_buffers(pa.large_binary(), len(heads), buffers))


def _serialize_pieces(pieces: Pieces, bucket: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(bucket, kind="stable")
    (heads, contents), bucket = pieces.take(order), bucket[order]
    data, offsets = get_bytes_and_offsets(contents)
    starts = run_starts(bucket)
    bounds = list(pairwise([*starts, len(bucket)]))
    compress = zstandard.ZstdCompressor(level=3).compress
    columns = {
        "bucket": bucket[starts].astype(np.int32),
        "heads": pa.array(
            [compress(heads[a:b].tobytes()) for a, b in bounds], pa.binary()
        ),
        "contents": pa.array(
            [compress(data[offsets[a] : offsets[b]]) for a, b in bounds], pa.binary()
        ),
    }
    return pa.record_batch(columns)


def _split_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in pairwise(
            [*run_starts(batch["bucket"].to_numpy()), len(batch)]
        ):
            yield batch.slice(start, end - start)


def _search(
    batches: Iterable[pa.RecordBatch],
    finder: DuplicateFinder,
    within_documents: bool,
    limit: int,
) -> Iterator[pa.RecordBatch]:
    """Find duplicate spans in one bucket, deduplicating the buffer when it exceeds ``limit``."""
    decompress = zstandard.ZstdDecompressor().decompress
    buffered = [np.empty(0, _HEADER_DTYPE)]
    data = bytearray()
    for batch in batches:
        for heads, contents in zip(batch["heads"], batch["contents"], strict=True):
            heads = np.frombuffer(decompress(heads.as_buffer()), _HEADER_DTYPE)
            buffered.append(heads)
            data += decompress(contents.as_buffer())
            if len(data) > limit:
                heads, contents = _mark_duplicate_pieces(
                    _build_pieces(np.concatenate(buffered), data), within_documents
                )
                buffered = [heads]
                data = bytearray(get_bytes_and_offsets(contents)[0])
                limit = max(limit, 2 * len(data))
        heads = np.concatenate(buffered)
        duplicates = heads[heads["is_copy"]]
        buffered = [heads[~heads["is_copy"]]]
        yield _build_span_batch(duplicates, duplicates["start"], duplicates["end"])

    for group in _iter_candidate_groups(_build_pieces(buffered[0], data)):
        piece_idx, start, end = finder(group)
        is_span_start = np.ones(len(piece_idx), bool)
        is_span_start[1:] = (piece_idx[1:] != piece_idx[:-1]) | (start[1:] > end[:-1])
        heads = group.heads[piece_idx[is_span_start]]
        yield _build_span_batch(
            heads,
            heads["start"] + start[is_span_start],
            heads["start"] + end[np.roll(is_span_start, -1)],
        )


def _iter_candidate_groups(pieces: Pieces) -> Iterator[Pieces]:
    """Yield small groups of pieces in corpus order, keeping identical windows in the same group.

    Non-periodic pieces with a unique minimiser cannot contain duplicates and are skipped. Pieces
    from duplicate rows are included once.
    """
    heads = pieces.heads
    _, minimiser_ids, counts = np.unique(
        heads["minimiser"], return_inverse=True, return_counts=True
    )
    indices = np.flatnonzero((counts[minimiser_ids] > 1) | heads["periodic"])
    indices = indices[_corpus_order(heads[indices])]
    indices = indices[
        run_starts(*[heads[field][indices] for field in _POSITION_FIELDS])
    ]
    window_counts = np.bincount(
        minimiser_ids[indices], heads["windows"][indices]
    ).astype(np.int64)
    group_ids = (
        counts_to_offsets(window_counts)[minimiser_ids[indices]] // _GROUP_WINDOWS
    )
    order = np.argsort(group_ids, kind="stable")
    for start, end in pairwise([*run_starts(group_ids[order]), len(order)]):
        yield pieces.take(indices[order[start:end]])


def _build_span_batch(
    heads: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.RecordBatch:
    key_columns = {name: heads[name].copy() for name in ("doc_id", "text_hash")}
    return pa.record_batch(
        key_columns | {"start": start.astype("i4"), "end": end.astype("i4")}
    )
