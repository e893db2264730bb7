"""Executor-side NumPy helpers for Arrow batches, word splitting, hashing and ranges."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so that each holds about ``max_bytes`` of ``text``."""
    for batch in batches:
        _, offsets = get_bytes_and_offsets(batch["text"])
        for start, end in pairwise(
            [*run_starts(offsets[:-1] // max_bytes), len(batch)]
        ):
            yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that all rows with the same key are in one batch."""
    pending = None
    for batch in filter(len, batches):
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        last_run_start = run_starts(batch[key].to_numpy())[-1]
        pending = batch.slice(last_run_start)
        if last_run_start:
            yield batch.slice(0, last_run_start)
    if pending is not None:
        yield pending


def get_bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a column's concatenated bytes and value offsets. The column must have no nulls."""
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    is_large = column.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(
        offsets, "i8" if is_large else "i4", column.offset + len(column) + 1
    )
    offsets = offsets[column.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_python_strings(column: pa.Array) -> list[str]:
    """Decode a string column. Spark allows invalid UTF-8, which is replaced with U+FFFD."""
    data, offsets = get_bytes_and_offsets(column)
    data = data.tobytes()
    return [
        data[start:end].decode(errors="replace")
        for start, end in pairwise(offsets.tolist())
    ]


def build_list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return indices of the first row and each row that differs from the previous in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from 1 to ``width`` by merging it with shifted copies."""
    span = 1
    while span < width:
        step = min(span, width - span)
        span += step
        yield step


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end positions, splitting on whitespace and at the text ``offsets``."""
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != 32) & (data - np.uint8(9) > 4)
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary & in_word[1:]), np.flatnonzero(
        is_boundary & in_word[:-1]
    )


def sliding_uint64(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Read the eight bytes starting at each position as a 64-bit integer."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers."""
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    return values


def pack_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pack each word's bytes and length into two uint64s. The second is 0 for 16 bytes or more."""
    blocks = sliding_uint64(np.pad(data, (0, 9)))
    starts = offsets[:-1]
    sizes = np.diff(offsets)
    head = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    tail = blocks[starts + 8] & _LOW_BYTE_MASKS[np.clip(sizes - 8, 0, 7)]
    tail |= (sizes + 1).astype(np.uint64) << np.uint64(56)
    return np.stack((head, tail * (sizes < 16)), axis=1)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word."""
    blocks = sliding_uint64(data)
    sizes = ends - starts
    hashes = mix64(mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]))
    long_word_idx = np.flatnonzero(sizes > 8)
    counts = (sizes[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, counts)
    offsets = 8 * concat_ranges(1, counts)
    tail_blocks = (
        blocks[starts[word_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - offsets, 8)]
    )
    np.add.at(
        hashes, word_idx, mix64(mix64(mix64(tail_blocks) + offsets.astype(np.uint64)))
    )
    return mix64(hashes + sizes.astype(np.uint64))


def hash_ngrams(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each n-gram of ``width`` symbols."""
    hashes = symbols.astype(np.uint64)
    for step in doubling_steps(width):
        hashes = mix64(hashes[:-step] + np.uint64(step)) + hashes[step:]
    return mix64(hashes)
