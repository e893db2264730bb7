"""Split texts into runs of sliding windows that share a minimiser (their smallest n-gram hash).

Equal windows have equal minimisers, so only windows with the same minimiser need to be compared.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from brickyard.llm.arrays import (
    doubling_steps,
    get_bytes_and_offsets,
    hash_ngrams,
    hash_words,
    concat_ranges,
    split_text_batches,
    word_bounds,
)

# Longer runs are split, so text like "aaaa..." yields identical pieces that can be deduplicated.
MAX_RUN = 255
# Maximum number of common n-grams to rank last. Any others only skew buckets; results are the same.
MAX_COMMON_NGRAMS = 1 << 20

_SAMPLE_OCCURRENCES = 12
_CACHE_WINDOWS = 1 << 15
_COMMON_NGRAM_PENALTY = np.uint64(1 << 63)


class Symbols(NamedTuple):
    """The word hashes or bytes of a batch of texts. Only words need explicit byte bounds."""

    values: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None

    def byte_bounds(
        self, first: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            (first, end)
            if self.starts is None
            else (self.starts[first], self.ends[end - 1])
        )


@dataclass(frozen=True)
class Windows:
    """Sliding window settings: window ``width`` and minimiser size ``gram``, in words or bytes."""

    width: int
    gram: int
    of_words: bool

    def __post_init__(self):
        if not 1 <= self.gram <= self.width:
            raise ValueError(
                "A minimiser must have from one symbol to as many as a window"
            )

    @property
    def expansion(self) -> float:
        """The average number of runs that contain each symbol."""
        return 1 + 2 * (self.width - 1) / (self.width - self.gram + 2)

    def symbols(self, data: np.ndarray, offsets: np.ndarray) -> Symbols:
        if not self.of_words:
            return Symbols(data, offsets)
        starts, ends = word_bounds(data, offsets)
        hashes = hash_words(data, starts, ends)
        return Symbols(hashes, np.searchsorted(starts, offsets), starts, ends)


class Runs(NamedTuple):
    """Runs of ``count`` windows starting at symbol ``first``.

    Only ``periodic`` runs can contain the same window more than once.
    """

    row: np.ndarray
    first: np.ndarray
    count: np.ndarray
    minimiser: np.ndarray
    periodic: np.ndarray


def find_common_ngrams(
    texts: DataFrame, windows: Windows, documents: float
) -> np.ndarray:
    """Return a hash table flagging n-grams that occur in roughly ``documents`` or more documents.

    Frequencies are estimated from a sample. These n-grams would cause bucket skew as minimisers,
    so they are ranked last.
    """

    def extract_document_ngrams(batches):
        for batch in split_text_batches(batches, 1 << 20):
            symbols = windows.symbols(*get_bytes_and_offsets(batch["text"]))
            ngrams = [
                np.unique(hash_ngrams(symbols.values[start:end], windows.gram))
                for start, end in pairwise(symbols.offsets)
            ]
            yield pa.record_batch({"gram": np.concatenate(ngrams).view(np.int64)})

    ngram_counts = (
        texts.select("text")
        .sample(fraction=min(1.0, _SAMPLE_OCCURRENCES / documents), seed=0)
        .mapInArrow(extract_document_ngrams, "gram long")
        .groupBy("gram")
        .count()
        .where(col("count") >= _SAMPLE_OCCURRENCES)
        .orderBy(desc("count"), "gram")
        .limit(MAX_COMMON_NGRAMS)
    )
    ngrams = ngram_counts.toArrow()["gram"].to_numpy()
    is_common = np.zeros(16 << len(ngrams).bit_length(), bool)
    is_common[ngrams & (len(is_common) - 1)] = True
    return is_common


def minimiser_runs(symbols: Symbols, windows: Windows, is_common: np.ndarray) -> Runs:
    """Assign each window to exactly one run. Each text is split independently of its neighbours."""
    n_windows = max(len(symbols.values) - windows.width + 1, 0)
    window_limits = np.maximum(
        symbols.offsets[1:] - windows.width + 1, symbols.offsets[:-1]
    )
    is_run_start = np.zeros(len(symbols.values) + 1, bool)
    is_run_start[symbols.offsets] = is_run_start[window_limits] = True
    starts_with_minimiser = np.zeros(n_windows, bool)
    minimisers = [np.empty(0, np.uint64)]
    prev_minimum = 0
    for start in range(0, n_windows, _CACHE_WINDOWS):
        end = min(start + _CACHE_WINDOWS, n_windows)
        minima = ranks = _rank_ngrams(
            symbols.values[start : end + windows.width - 1], windows, is_common
        )
        for step in doubling_steps(windows.width - windows.gram + 1):
            minima = np.minimum(minima[:-step], minima[step:])
        is_run_start[start] |= minima[0] != prev_minimum
        is_run_start[start + 1 : end] |= minima[1:] != minima[:-1]
        starts_with_minimiser[start:end] = ranks[: end - start] == minima
        minimisers.append(minima[is_run_start[start:end]])
        prev_minimum = minima[-1]

    starts = np.flatnonzero(is_run_start[:n_windows])
    lengths = np.diff(starts, append=n_windows)
    row = np.searchsorted(symbols.offsets, starts, "right") - 1
    # If a run continues after its minimiser leaves the window, it contains that n-gram twice.
    periodic = np.zeros(len(starts), bool)
    repeat_positions = np.flatnonzero(
        starts_with_minimiser & ~is_run_start[1 : n_windows + 1]
    )
    periodic[np.searchsorted(starts, repeat_positions, "right") - 1] = True

    n_splits = np.where(starts < window_limits[row], -(-lengths // MAX_RUN), 0)
    run = np.repeat(np.arange(len(starts)), n_splits)
    offset = MAX_RUN * concat_ranges(0, n_splits)
    lengths = np.minimum(lengths[run] - offset, MAX_RUN)
    return Runs(
        row[run],
        starts[run] + offset,
        lengths,
        np.concatenate(minimisers)[run],
        periodic[run],
    )


def _rank_ngrams(
    values: np.ndarray, windows: Windows, is_common: np.ndarray
) -> np.ndarray:
    hashes = hash_ngrams(values, windows.gram)
    ranks = hashes >> np.uint64(1)
    ranks[
        is_common.take(hashes.view(np.int64) & (len(is_common) - 1))
    ] |= _COMMON_NGRAM_PENALTY
    return ranks
