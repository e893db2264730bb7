"""A multi-index Hamming join that finds all signature pairs within a given Hamming distance.

Signatures are split into chunks. By the pigeonhole principle, any pair within the radius has a
chunk with at most the allowed number of mismatches. Each chunk emits one key for every way to mask
that many symbols, so the pair must share a key. Rows sharing a key are compared in tiles of bounded
size, and pairs are deduplicated by emitting each only under its first shared key.
"""

from dataclasses import dataclass
from functools import partial
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    from_json,
    lit,
    overlay,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from brickyard.llm.arrays import (
    get_bytes_and_offsets,
    build_list_array,
    concat_ranges,
    run_starts,
    rebatch_by_key,
)
from brickyard.llm.corpus import materialize
from brickyard.operators.keyed import (
    join_with_hot_key_broadcast,
    join_with_adaptive_skew,
    screen,
    repartition_for_fanout,
)

# Maximum number of rows per join key that a single task processes.
HOT_KEY_ROWS = 100_000


@dataclass(frozen=True)
class HammingIndex:
    """Key layout for signatures of ``chunks * chunk_symbols`` symbols of ``symbol_bits`` bits."""

    chunks: int = 24
    chunk_symbols: int = 5
    chunk_errors: int = 1
    symbol_bits: int = 16

    def __post_init__(self):
        if not (
            0 <= self.chunk_errors < self.chunk_symbols < 256
            and 1 <= self.symbol_bits <= 16
        ):
            raise ValueError(
                "A chunk needs more symbols than errors, and a symbol 1 to 16 bits"
            )

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which a shared key is guaranteed."""
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def symbol_type(self) -> np.dtype:
        return np.dtype("u1" if self.symbol_bits <= 8 else "<u2")

    @property
    def blanks(self) -> list[tuple[int, ...]]:
        return list(combinations(range(self.chunk_symbols), self.chunk_errors))


def assign_buckets(
    signatures: DataFrame, index: HammingIndex, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return one row per ``node`` and ``key``, keeping only keys shared by multiple nodes.

    ``signatures`` has one row per node, with a binary ``signature`` and a ``load``: the fraction
    of a block that it occupies. The result also includes the ``slot`` that produced the key, and
    the number of ``blocks`` and the smallest node (``pivot``) of the key's bucket. For joins, each
    bucket is salted into ``slices`` of about ``hot_rows`` members.
    """
    postings = _build_postings(repartition_for_fanout(signatures, ["node"]), index)
    num_slices = ceil(col("count") / hot_rows).alias("slices")
    shared_keys = materialize(
        postings.groupBy("key").count().where("count > 1").select("key", num_slices)
    )
    candidates = screen(postings, shared_keys, ["key"])[0]
    members = materialize(
        join_with_hot_key_broadcast(
            candidates, shared_keys, ["key"], "slices", hot_rows=1
        )
    )
    buckets = members.groupBy("key", "slices").agg(
        ceil(F.sum("load")).cast("long").alias("blocks"), F.min("node").alias("pivot")
    )
    return materialize(_join_buckets(members, buckets))


def _join_buckets(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Run a salted join: hash each member to one slice and replicate bucket rows to all slices."""
    members = members.withColumn("slice", _block_id(col("slices")))
    buckets = buckets.withColumn("slice", explode(sequence(lit(0), col("slices") - 1)))
    return join_with_adaptive_skew(
        members, buckets.drop("slices"), ["key", "slice"], "inner"
    ).drop("slice")


def _build_postings(signatures: DataFrame, index: HammingIndex) -> DataFrame:
    symbol_bytes = index.symbol_type.itemsize
    chunk_bytes = index.chunk_symbols * symbol_bytes
    slots = [
        [
            1 + chunk * chunk_bytes,
            *(1 + position * symbol_bytes for position in masked_positions),
        ]
        for chunk, masked_positions in product(range(index.chunks), index.blanks)
    ]
    slots = from_json(lit(str(slots)), "array<array<int>>")
    chunk = substring("signature", col("places")[0], chunk_bytes)
    for i in range(1, index.chunk_errors + 1):
        chunk = overlay(chunk, lit(bytes(symbol_bytes)), col("places")[i])
    return signatures.select("*", posexplode(slots).alias("slot", "places")).select(
        xxhash64("slot", chunk).alias("key"), "slot", "node", "load"
    )


def build_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, each including the bucket's pivot.

    This covers all pairs in a single-block bucket. For larger buckets the work is linear, and the
    tiles are enough to connect a cluster of duplicates.
    """
    all_blocks = sequence(lit(0), col("blocks") - 1)
    assigned_block = array(_block_id(col("blocks")))
    blocks = when(col("node") == col("pivot"), all_blocks).otherwise(assigned_block)
    return members.select("*", explode(blocks).alias("block")).selectExpr(
        "xxhash64(key, block) AS tile", "slot", "node", "node AS component", "0 AS side"
    )


def build_cross_component_tiles(members: DataFrame) -> DataFrame:
    """Build tiles covering every pair of a bucket's members whose ``component`` differs.

    The bucket's largest component gets dedicated blocks, which need no comparison with each other.
    """
    loads = members.groupBy("key", "slices", "component").agg(
        F.sum("load").alias("load")
    )
    buckets = (
        loads.groupBy("key", "slices")
        .agg(
            F.max(struct("load", "component")).alias("top"),
            F.sum("load").alias("total"),
        )
        .where("total > top.load")
        .selectExpr(
            "key",
            "slices",
            "top.component AS largest",
            "CAST(ceil(top.load) AS long) AS inner_blocks",
            "CAST(ceil(total - top.load) AS long) AS outer_blocks",
        )
    )
    inner_blocks = col("inner_blocks")
    outer_blocks = col("outer_blocks")
    in_largest = col("component") == col("largest")
    block = when(in_largest, outer_blocks + _block_id(inner_blocks)).otherwise(
        _block_id(outer_blocks)
    )
    paired_blocks = sequence(
        lit(0),
        when(in_largest, outer_blocks).otherwise(outer_blocks + inner_blocks) - 1,
    )
    return (
        _join_buckets(members, buckets)
        .select("*", block.alias("block"), explode(paired_blocks).alias("other"))
        .selectExpr(
            "xxhash64(key, least(block, other), greatest(block, other)) AS tile",
            "slot",
            "node",
            "component",
            "CAST(sign(block - other) AS int) AS side",
        )
    )


def _block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64("key", "node"), num_blocks)


def find_pairs_within_radius(
    tiles: DataFrame, signatures: DataFrame, index: HammingIndex
) -> DataFrame:
    """Return pairs within the radius as adjacency lists, one per ``tile`` and matched ``node``.

    ``seat`` is the node's index within the tile, and ``partners`` lists the higher indices that it
    is paired with.
    """
    tile_signatures = join_with_adaptive_skew(
        tiles, signatures.select("node", "signature"), ["node"], "inner"
    )
    return (
        repartition_for_fanout(tile_signatures, ["tile"])
        .sortWithinPartitions("tile", "node")
        .mapInArrow(
            partial(_compare_signatures, index=index),
            "tile long, seat int, node binary, partners array<int>",
        )
    )


def _compare_signatures(batches, index: HammingIndex):
    for batch in rebatch_by_key(batches, "tile"):
        tile_sizes = np.diff(run_starts(batch["tile"].to_numpy()), append=len(batch))
        largest_first = np.argsort(-np.repeat(tile_sizes, tile_sizes), kind="stable")
        batch = batch.take(largest_first)
        tile_sizes = np.sort(tile_sizes)[::-1]
        left, right = _find_close_row_pairs(batch, tile_sizes, index)
        local_indices = concat_ranges(0, tile_sizes).astype(np.int32)
        neighbors = local_indices[right[np.argsort(left, kind="stable")]]
        columns = {
            "tile": batch["tile"],
            "seat": local_indices,
            "node": batch["node"],
            "partners": build_list_array(
                neighbors, np.bincount(left, minlength=len(batch))
            ),
        }
        yield pa.record_batch(columns).take(np.union1d(left, right))


def _find_close_row_pairs(
    batch: pa.RecordBatch, tile_sizes: np.ndarray, index: HammingIndex
) -> np.ndarray:
    """Return the row index pairs within the radius. Tiles must be sorted by descending size.

    Each iteration compares all rows that are a fixed offset apart.
    """
    symbols = (
        get_bytes_and_offsets(batch["signature"])[0]
        .view(index.symbol_type)
        .reshape(len(batch), -1)
    )
    symbols = np.ascontiguousarray(symbols.T).reshape(
        index.chunks, index.chunk_symbols, -1
    )
    tile, side, slot = (batch[name].to_numpy() for name in ("tile", "side", "slot"))
    component = batch["component"].dictionary_encode().indices.to_numpy()
    unmasked = np.array(
        [~np.isin(range(index.chunk_symbols), masked) for masked in index.blanks]
    )

    pairs = [np.empty((2, 0), np.int32)]
    for offset in range(1, tile_sizes[0]):
        end = tile_sizes[tile_sizes > offset].sum()
        left = slice(0, end - offset)
        right = slice(offset, end)
        mismatches = symbols[..., left] != symbols[..., right]
        errors = mismatches.view(np.uint8).sum(axis=1, dtype=np.uint8)
        rows = np.flatnonzero(
            (tile[left] == tile[right])
            & (component[left] != component[right])
            & (side[left] * side[right] <= 0)
            & (errors.sum(axis=0, dtype=np.int32) <= index.radius)
        )
        first_chunk = (errors[:, rows] <= index.chunk_errors).argmax(axis=0)
        first_mask = (mismatches[first_chunk, :, rows] @ unmasked.T).argmin(axis=1)
        rows = rows[first_chunk * len(unmasked) + first_mask == slot[rows]].astype(
            np.int32
        )
        pairs.append(np.stack((rows, rows + offset)))
    return np.concatenate(pairs, axis=1)
