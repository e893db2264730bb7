"""Build a trigram inverted index and translate regular expressions into Boolean queries on it.

A trigram is three UTF-8 bytes with ASCII letters lowercased. Queries may return false positives,
but never miss a text that the regex matches.
"""

import re
from collections.abc import Collection, Iterable
from functools import partial, reduce
from itertools import product
from re import _parser as syntax
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_intersect, array_union, coalesce, col

from brickyard.llm.arrays import (
    get_bytes_and_offsets,
    build_list_array,
    run_starts,
    split_text_batches,
)
from brickyard.llm.corpus import DOCUMENT_TYPE, select_keyed_texts

# Maximum number of exact strings to enumerate for a subexpression; larger sets are not tracked.
_MAX_SPELLINGS = 16
_SEGMENT_BYTES = 2 << 20


class Query(NamedTuple):
    """An AND (if ``needs_all``) or OR of ``terms``, each a trigram or a nested query."""

    needs_all: bool
    terms: tuple["Query | bytes", ...]

    def trigrams(self) -> set[bytes]:
        nested = [
            {term} if isinstance(term, bytes) else term.trigrams()
            for term in self.terms
        ]
        return set().union(*nested)


MATCH_ALL = Query(True, ())


def trigram_query(pattern: str) -> Query:
    """Return the query for ``pattern`` under ``re.ASCII``, or ``MATCH_ALL`` if unconstrained."""
    return _as_query(_analyze_sequence(syntax.parse(pattern, re.ASCII)))


def build_index(
    docs: DataFrame, trigrams: Collection[bytes] | None = None
) -> DataFrame:
    """Index the given ``trigrams`` (all by default) in segments of a few megabytes of text.

    Each row is one segment: its ``documents``, and ``postings`` that map each integer-encoded
    trigram to indices in that array. Segments are queried independently, so no shuffle is needed.
    """
    trigram_codes = (
        None if trigrams is None else [int.from_bytes(trigram) for trigram in trigrams]
    )
    return select_keyed_texts(docs).mapInArrow(
        partial(_index_segments, numbers=trigram_codes),
        f"documents array<{DOCUMENT_TYPE}>, postings map<int,array<int>>",
    )


def matching_places(query: Query | bytes) -> Column:
    """Evaluate ``query`` on a segment's posting lists and return the matching document indices."""
    if isinstance(query, bytes):
        return coalesce(col("postings")[int.from_bytes(query)], array())
    combine = array_intersect if query.needs_all else array_union
    return reduce(combine, map(matching_places, query.terms))


def _index_segments(batches, numbers: list[int] | None):
    is_indexed = np.full(1 << 24, numbers is None)
    is_indexed[numbers or []] = True
    for batch in split_text_batches(batches, _SEGMENT_BYTES):
        data, offsets = get_bytes_and_offsets(pc.ascii_lower(batch["text"]))
        block_entries = [np.empty(0, np.int64)]
        for block_start in range(0, len(data), _SEGMENT_BYTES):
            block = data[block_start : block_start + _SEGMENT_BYTES + 2].astype(
                np.int32
            )
            trigrams = block[:-2] << 16 | block[1:-1] << 8 | block[2:]
            positions = np.flatnonzero(is_indexed.take(trigrams))
            doc_idx = np.searchsorted(offsets, block_start + positions, "right") - 1
            entries = trigrams[positions].astype(np.int64) << 32 | doc_idx
            block_entries.append(
                np.unique(entries[block_start + positions + 3 <= offsets[doc_idx + 1]])
            )
        entries = np.unique(np.concatenate(block_entries))
        trigrams = (entries >> 32).astype(np.int32)
        starts = run_starts(trigrams)
        posting_lists = build_list_array(
            entries.astype(np.int32), np.diff(starts, append=len(entries))
        )
        segment = {
            "documents": pa.ListArray.from_arrays([0, len(batch)], batch["document"]),
            "postings": pa.MapArray.from_arrays(
                [0, len(starts)], trigrams[starts], posting_lists
            ),
        }
        yield pa.record_batch(segment)


# Analysis result for a subexpression: the exact set of strings it can match, or a trigram query.
_MatchInfo = set[bytes] | Query


def _analyze_sequence(nodes: Iterable) -> _MatchInfo:
    required, exact_set = [], {b""}
    for match_info in map(_analyze_node, nodes):
        if isinstance(match_info, Query):
            required += [_as_query(exact_set), match_info]
            exact_set = {b""}
        elif len(exact_set) * len(match_info) > _MAX_SPELLINGS:
            required.append(_as_query(exact_set))
            exact_set = match_info
        else:
            exact_set = {left + right for left, right in product(exact_set, match_info)}
    return _and_query([*required, _as_query(exact_set)]) if required else exact_set


def _analyze_node(node: tuple) -> _MatchInfo:
    match node:
        case syntax.LITERAL, code:
            return {chr(code).encode(errors="surrogatepass").lower()}
        case syntax.RANGE, (low, high) if high - low < _MAX_SPELLINGS:
            return _merge_alternatives(
                [_analyze_node((syntax.LITERAL, code)) for code in range(low, high + 1)]
            )
        case syntax.IN, members:
            return _merge_alternatives([_analyze_node(member) for member in members])
        case syntax.BRANCH, (_, branches):
            return _merge_alternatives(
                [_analyze_sequence(branch) for branch in branches]
            )
        case syntax.SUBPATTERN, (_, flags, _, inner) if not flags & re.UNICODE:
            return _analyze_sequence(inner)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_count,
            max_count,
            inner,
        ):
            if max_count == 1:
                return _merge_alternatives(
                    [_analyze_sequence(inner), *([] if min_count else [{b""}])]
                )
            return _as_query(_analyze_sequence([*inner] * min(min_count, 3)))
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {b""}
    return MATCH_ALL


def _merge_alternatives(branches: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(branch, set) for branch in branches):
        exact_set = set().union(*branches)
        if len(exact_set) <= _MAX_SPELLINGS:
            return exact_set
    return _or_query([_as_query(branch) for branch in branches])


def _as_query(match_info: _MatchInfo) -> Query:
    if isinstance(match_info, Query):
        return match_info
    return _or_query(
        [
            _and_query(literal[i : i + 3] for i in range(len(literal) - 2))
            for literal in sorted(match_info)
        ]
    )


def _and_query(terms: Iterable[Query | bytes]) -> Query:
    return Query(
        True, tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    )


def _or_query(queries: list[Query]) -> Query:
    return MATCH_ALL if MATCH_ALL in queries else Query(False, tuple(queries))
