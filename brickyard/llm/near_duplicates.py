"""Cluster near-duplicates with b-bit MinHash, a Hamming join and exact Jaccard verification."""

from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    sha2,
    substring,
    unhex,
)

from brickyard.llm import hamming
from brickyard.llm.arrays import (
    get_bytes_and_offsets,
    hash_ngrams,
    hash_words,
    run_starts,
    mix64,
    split_text_batches,
    rebatch_by_key,
    word_bounds,
)
from brickyard.llm.corpus import (
    DOCUMENT_TYPE,
    join_document_results,
    select_keyed_texts,
    materialize,
)
from brickyard.llm.hamming import HammingIndex
from brickyard.operators.graph import connected_components
from brickyard.operators.keyed import (
    join_with_hot_key_broadcast,
    join_with_adaptive_skew,
    screen,
    repartition_for_fanout,
)

DEFAULT_INDEX = HammingIndex()

_BLOCK_SHINGLES = 1 << 20
_CACHE_SHINGLES = 512


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    index: HammingIndex = DEFAULT_INDEX,
    block_texts: int = 1024,
    hot_rows: int = hamming.HOT_KEY_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``document`` for each row.

    Two documents share an edge if their ASCII-lowercased shingle sets have a Jaccard similarity of
    at least ``min_percent``. ``component_id`` is the smallest id in the connected component, and
    that document is kept. Every pair of signatures within the Hamming radius of ``index`` is a
    candidate, and is verified on the actual shingles unless it is already connected. With the
    defaults, the false negative rate is 1 in 4,000 for pairs at exactly 75% similarity, and below
    1 in a million at 80%. Identical texts are deduplicated before comparison. Each task holds two
    blocks of about ``block_texts`` texts at a time, or fewer if the texts are long. Exact
    duplicates, buckets and components are counted first; those with more than ``hot_rows`` members
    are treated as hot keys and joined across many tasks.

    A text shorter than a shingle counts as one shingle. Texts without words and rows without an id
    are never matched and always kept. Duplicate rows all get their document's result.
    """
    texts = select_keyed_texts(docs).withColumn("node", _text_digest())
    hashed_docs = texts.mapInArrow(
        partial(_compute_signatures, width=shingle_words, index=index),
        f"document {DOCUMENT_TYPE}, node binary, n_shingles long, signature binary",
    )
    is_eligible = (col("n_shingles") > 0) & col("document.doc_id").isNotNull()
    hashed_docs = materialize(hashed_docs)
    load = greatest(lit(1 / block_texts), col("n_shingles") / _BLOCK_SHINGLES)
    load = least(load, lit(1)).cast("decimal(8,7)").alias("load")
    signatures = (
        hashed_docs.where(is_eligible).select("node", "signature", load).distinct()
    )
    verify = partial(
        _verify_candidate_pairs, width=shingle_words, min_percent=min_percent
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        candidates = materialize(
            hamming.find_pairs_within_radius(tiles, signatures, index)
        )
        node_texts = screen(
            texts.selectExpr("node", "binary(text) AS text"), candidates, ["node"]
        )[0]
        candidates = repartition_for_fanout(
            join_with_adaptive_skew(
                candidates, node_texts.distinct(), ["node"], "inner"
            ),
            ["tile"],
        )
        return materialize(
            candidates.sortWithinPartitions("tile", "seat").mapInArrow(
                verify, "src binary, dst binary"
            )
        )

    bucketed = hamming.assign_buckets(signatures, index, hot_rows)
    components = materialize(
        connected_components(find_edges(hamming.build_block_tiles(bucketed)))
    )
    multi_block = bucketed.where("blocks > 1")
    if not multi_block.isEmpty():
        components = _merge_components(
            components,
            find_edges(
                hamming.build_cross_component_tiles(
                    _with_components(multi_block, components)
                )
            ),
        )

    singletons = hashed_docs.where(~is_eligible).withColumn(
        "component_id", col("document.doc_id")
    )
    return (
        _with_smallest_ids(
            hashed_docs.where(is_eligible).drop("signature"), components, hot_rows
        )
        .unionByName(singletons, allowMissingColumns=True)
        .selectExpr(
            "document.doc_id",
            "n_shingles",
            "component_id",
            "document.doc_id <=> component_id AS kept",
            "document",
        )
    )


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Return the rows of ``docs`` kept by ``near_duplicate_groups``, deduplicated by document."""
    results = near_duplicate_groups(docs, **kwargs).groupBy("document", "kept").count()
    flagged = join_document_results(docs, results.where("NOT kept OR count > 1"))
    deduplicated = flagged.where("kept").dropDuplicates(["document"])
    return (
        flagged.where("kept IS NULL")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _text_digest() -> Column:
    return unhex(substring(sha2("text", 256), 1, 32))


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    return join_with_adaptive_skew(df, components, ["node"]).withColumn(
        "component", coalesce("component", "node")
    )


def _with_smallest_ids(
    df: DataFrame, components: DataFrame, hot_rows: int
) -> DataFrame:
    """Add ``component_id``: take the minimum id per text, then per component, and join it back."""
    texts = df.groupBy("node").agg(
        F.count("*").alias("copies"), F.min("document.doc_id").alias("first_id")
    )
    texts = materialize(_with_components(texts, components))
    component_stats = texts.groupBy("component").agg(
        F.count("*").alias("texts"), F.min("first_id").alias("component_id")
    )
    texts = join_with_hot_key_broadcast(
        texts, materialize(component_stats), ["component"], "texts", hot_rows
    )
    texts = materialize(texts.select("node", "copies", "component_id"))
    return join_with_hot_key_broadcast(df, texts, ["node"], "copies", hot_rows)


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    if edges.isEmpty():
        return components
    return materialize(connected_components(components.toDF("src", "dst").union(edges)))


def _compute_signatures(batches, width: int, index: HammingIndex):
    seeds = np.arange(1, index.symbols + 1, dtype=np.uint64)
    permutations = mix64(mix64(mix64(seeds))) | np.uint64(1)
    for batch in split_text_batches(batches, 1 << 20):
        shingle_counts, signatures = [], []
        for shingles in _hash_shingles(batch["text"], width):
            min_hashes = np.full(index.symbols, np.iinfo(np.uint64).max)
            for start in range(0, len(shingles), _CACHE_SHINGLES):
                permuted = (
                    shingles[start : start + _CACHE_SHINGLES, None] * permutations
                )
                min_hashes = np.minimum(min_hashes, permuted.min(axis=0))
            symbols = mix64(min_hashes) >> np.uint64(64 - index.symbol_bits)
            shingle_counts.append(len(shingles))
            signatures.append(symbols.astype(index.symbol_type).tobytes())
        key_columns = {name: batch[name] for name in ("document", "node")}
        yield pa.record_batch(
            key_columns | {"n_shingles": shingle_counts, "signature": signatures}
        )


def _hash_shingles(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    data, offsets = get_bytes_and_offsets(pc.ascii_lower(texts))
    starts, ends = word_bounds(data, offsets)
    word_hashes = hash_words(data, starts, ends)
    ngram_hashes = hash_ngrams(word_hashes, width)
    for start, end in pairwise(np.searchsorted(starts, offsets).tolist()):
        if end - start < width:
            yield hash_ngrams(word_hashes[start:end], end - start)
        else:
            sorted_hashes = np.sort(ngram_hashes[start : end - width + 1])
            yield sorted_hashes[run_starts(sorted_hashes)]


def _verify_candidate_pairs(batches, width: int, min_percent: int):
    for batch in rebatch_by_key(split_text_batches(batches, 4 << 20), "tile"):
        edges = []
        for start, end in pairwise([*run_starts(batch["tile"].to_numpy()), len(batch)]):
            tile = batch.slice(start, end - start).to_pydict()
            edges += _find_spanning_edges(tile, width, min_percent)
        endpoints = [
            pa.array([edge[side] for edge in edges], pa.binary()) for side in (0, 1)
        ]
        yield pa.record_batch(endpoints, names=["src", "dst"])


def _find_spanning_edges(
    tile: dict[str, list], width: int, min_percent: int
) -> list[tuple]:
    """Verify a tile's candidate pairs and return edges from nodes to their component's root."""
    shingle_ids, id_counter = {}, count()
    shingle_sets = {
        slot: np.fromiter(
            map(shingle_ids.setdefault, _shingles(text, width), id_counter), np.intp
        )
        for slot, text in zip(tile["seat"], tile["text"], strict=True)
    }
    in_current = np.zeros(next(id_counter), bool)
    roots = np.arange(tile["seat"][-1] + 1)
    for slot, candidates in zip(tile["seat"], tile["partners"], strict=True):
        current = shingle_sets[slot]
        in_current[current] = True
        for candidate in candidates:
            if roots[candidate] != roots[slot]:
                overlap = np.count_nonzero(in_current[shingle_sets[candidate]])
                if 100 * overlap >= min_percent * (
                    len(current) + len(shingle_sets[candidate]) - overlap
                ):
                    roots[roots == roots[candidate]] = roots[slot]
        in_current[current] = False
    nodes = dict(zip(tile["seat"], tile["node"], strict=True))
    return [
        (node, nodes[roots[slot]])
        for slot, node in nodes.items()
        if roots[slot] != slot
    ]


def _shingles(text: bytes, width: int) -> set[bytes]:
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(width, len(words))))
    return set(map(b" ".join, zip(*shifted, strict=False)))
