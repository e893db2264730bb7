"""Skew-tolerant deduplication, ranking and joins by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    max_by,
    min_by,
    shiftright,
    struct,
    xxhash64,
)

from brickyard.workspace import checkpoint

MAX_BROADCAST_ROWS = 200_000

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_BLOOM_FILTER_WORDS = 1 << 21


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the maximum ``order_by`` per key. Each task shuffles one row per key."""
    return _select_row_per_key(df, keys, order_by, max_by)


def get_earliest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the minimum ``order_by`` per key. Each task shuffles one row per key."""
    return _select_row_per_key(df, keys, order_by, min_by)


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func
) -> DataFrame:
    payload = struct(*[name for name in df.columns if name not in keys])
    return (
        df.groupBy(*keys)
        .agg(agg_func(payload, struct(*order_by)).alias("row"))
        .select(*keys, "row.*")
    )


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per key by ascending ``order_by``, ranked from 1 in ``place``.

    Spark also applies the limit before the shuffle, so each task sends at most ``k`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= k)


def join_with_adaptive_skew(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``left`` to ``right`` so adaptive query execution (AQE) can split skewed partitions.

    AQE only does so when both sides are shuffled for the join, which is not the case if one was
    just aggregated on the same keys. Adding a hash to the join keys forces both shuffles, and lets
    the sort compare numbers instead of URLs with long common prefixes.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if mismatched := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(f"Join keys differ in type: {mismatched}")
    key_hash = xxhash64(*keys)
    left = left.withColumn("key_hash", key_hash)
    right = right.withColumn("key_hash", key_hash)
    return left.join(right, ["key_hash", *keys], how).drop("key_hash")


def join_with_hot_key_broadcast(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    size_col: str,
    hot_rows: int = 100_000,
) -> DataFrame:
    """Join ``df`` to ``groups``, using the group sizes in ``size_col`` to avoid skewed tasks.

    The few groups larger than ``hot_rows`` are broadcast, so their rows are not shuffled.
    """
    hot_groups = broadcast_if_small(groups.where(col(size_col) > hot_rows))
    non_hot_joined = join_with_adaptive_skew(
        df.join(hot_groups, list(keys), "left_anti"), groups, keys, "inner"
    )
    return df.join(hot_groups, list(keys)).unionByName(non_hot_joined)


def screen(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches in ``lookup`` and definite non-matches.

    Broadcasts a size-bounded Bloom filter of the ``lookup`` keys, so ``df`` is not shuffled. Only
    the possible matches need an exact join, which avoids shuffling wide rows that match nothing.
    The false positive rate is about 1% at ten million keys; more keys only raise that rate.
    """
    word_index, mask = _bloom_word_and_mask(keys)
    bloom_filter = lookup.groupBy(word_index.alias("filter_word")).agg(
        bit_or(mask).alias("filter_bits")
    )
    missing_bits = bitwise_not("filter_bits").bitwiseAND(mask)
    might_match = (word_index == col("filter_word")) & (missing_bits == 0)
    return tuple(
        df.join(broadcast(bloom_filter), might_match, how) for how in ("semi", "anti")
    )


def _bloom_word_and_mask(keys: Sequence[str]) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and a mask of up to three bits within that word."""
    key_hash = xxhash64(*keys)
    first, second, third = (
        call_function(
            "shiftleft", lit(1).cast("long"), _extract_six_bits(key_hash, shift)
        )
        for shift in (40, 46, 52)
    )
    return key_hash.bitwiseAND(_BLOOM_FILTER_WORDS - 1), first.bitwiseOR(
        second
    ).bitwiseOR(third)


def _extract_six_bits(value: Column, shift: int) -> Column:
    return shiftright(value, shift).bitwiseAND(63).cast("int")


def repartition_for_fanout(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition rows across all shuffle partitions before an expensive fan-out.

    AQE sizes tasks by their input and would otherwise coalesce these few rows into one partition.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it is within ``max_rows``."""
    df = checkpoint(df)
    return broadcast(df) if df.count() <= max_rows else df
