"""Mix sources to target weights using hash-based sampling, with thresholds found from histograms.

Every document has a deterministic sampling key, ``draw``. Each source is included in full as many
times as its target allows, plus once more for documents whose key is below a threshold. A larger
budget only raises the pass count or threshold, so smaller mixes are subsets of larger ones.
Documents are never sorted or shuffled.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from brickyard.llm.corpus import (
    count_words,
    document_key,
    materialize,
    compute_partition_offsets,
    text_or_empty,
)
from brickyard.operators.keyed import broadcast_if_small, join_with_adaptive_skew
from brickyard.workspace import checkpoint

_SAMPLE_KEY_BITS = 60
_LEVEL_BITS = 12
_MIX_KEYS = ("origin", "budget")


def measure_documents(
    docs: DataFrame, size: Column | None = None, seed: int = 0
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size`` and sampling key ``draw``.

    ``size`` defaults to the word count, and a null size counts as 0.
    """
    size = (
        count_words(text_or_empty())
        if size is None
        else coalesce(size.cast("long"), lit(0))
    )
    source = col("source").cast("string").alias("source")
    return materialize(
        docs.select("doc_id", source, size.alias("size"), _sample_key(seed))
    )


def cycle_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    partitioned = checkpoint(sources.withColumn("part", spark_partition_id()))
    row_number = F.row_number().over(
        Window.partitionBy("part").orderBy(asc_nulls_last("source"))
    )
    weight_index = (col("before") + row_number - 1) % len(weights)
    weight = lit([float(w) for w in weights])[weight_index.cast("int")]
    return partitioned.join(
        compute_partition_offsets(partitioned, "part", lit(1)), "part"
    ).select("source", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame, weights: DataFrame, budgets: Sequence[float], max_repeats: float
) -> DataFrame:
    """Compute ``source_size``, ``target``, ``passes`` and ``threshold`` per source and budget.

    ``sizes`` comes from ``measure_documents``. Each budget is a multiple of the total size and is
    allocated to sources by ``weight``. Targets are capped at ``max_repeats`` times the source size,
    and the excess is redistributed to the other sources. Null is treated as a regular source.
    Sources without a positive weight get a zero target, and multiple weights for a source are
    summed. Each source ends up within half a document of its target, where duplicate rows count as
    one document because they share a sampling key.
    """
    sizes = sizes.select(_source_join_key(), "size", "draw")
    weights = (
        weights.where("weight > 0")
        .groupBy(_source_join_key())
        .agg(F.sum("weight").alias("weight"))
    )
    sources = checkpoint(
        sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "origin", "left")
        .withColumn("weight", coalesce(col("weight").cast("double"), lit(0.0)))
        .withColumn("ceiling", col("source_size") * float(max_repeats))
    )
    targets = reduce(
        DataFrame.union, [_allocate_targets(sources, budget) for budget in set(budgets)]
    )
    targets = targets.withColumn(
        "passes", expr("nvl(floor(try_divide(target, source_size)), 0)")
    )
    remainders = targets.selectExpr(
        *_MIX_KEYS, "target - passes * source_size AS need"
    ).where("need > 0")
    return targets.join(
        _find_sampling_thresholds(sizes, remainders), list(_MIX_KEYS), "left"
    ).selectExpr(
        "origin[0] AS source",
        "budget",
        "source_size",
        "target",
        "passes",
        "nvl(threshold, 0) AS threshold",
    )


def count_copies(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Join ``df`` to each budget's plan on ``source``, and add ``copies`` based on ``draw``."""
    plan = broadcast_if_small(plan.select("*", _source_join_key()).drop("source"))
    joined = join_with_adaptive_skew(
        df.select("*", _source_join_key()), plan, ["origin"], "inner"
    ).drop("origin")
    return joined.withColumn("copies", expr("passes + IF(draw < threshold, 1, 0)"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Deterministically sample and replicate the rows of ``docs`` according to ``plan_mix``.

    Null and empty texts have size 0 and are sampled by key as usual, but a source with no words is
    dropped. Rows without an id get their sampling key from their text. Every duplicate row counts.
    """
    plan = plan_mix(measure_documents(docs, size, seed), weights, [budget], max_repeats)
    with_copies = count_copies(
        docs.select(struct("*").alias("row"), "source", _sample_key(seed)), plan
    )
    copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return with_copies.select("row", copies).select("row.*")


def _sample_key(seed: int) -> Column:
    key_hash = xxhash64(lit(seed), document_key())
    return shiftrightunsigned(key_hash, 64 - _SAMPLE_KEY_BITS).alias("draw")


def _source_join_key() -> Column:
    """Wrap the source in an array to make a null-safe join key."""
    return array(col("source").cast("string")).alias("origin")


def _allocate_targets(sources: DataFrame, budget: float) -> DataFrame:
    """Increase the size per unit of weight until uncapped sources use the remaining budget."""
    scale = 0.0
    while True:
        is_capped = col("ceiling") <= scale * col("weight")
        remaining = budget * F.sum("source_size") - F.sum(
            when(is_capped, col("ceiling")).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        next_scale = sources.agg(try_divide(remaining, uncapped_weight)).first()[0]
        if next_scale is None or next_scale <= scale:
            break
        scale = next_scale
    target = least("ceiling", scale * col("weight")).alias("target")
    return sources.select(
        "origin", lit(float(budget)).alias("budget"), "source_size", target
    )


def _find_sampling_thresholds(sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """Find the threshold whose sampled size is closest to ``need``, per source and budget.

    Each level sums the sizes into a 4,096-bucket histogram, then narrows the search to the bucket
    where the cumulative size crosses ``need``, until that bucket contains a single sampling key.
    """
    pending = remainders.withColumn("prefix", lit(0).cast("long"))
    results = []
    cumulative_size = F.sum("size").over(
        Window.partitionBy(*_MIX_KEYS).orderBy("bucket")
    )
    for shift in range(_SAMPLE_KEY_BITS - _LEVEL_BITS, -1, -_LEVEL_BITS):
        prefixed = sizes.withColumn("prefix", shiftright("draw", shift + _LEVEL_BITS))
        boundaries = checkpoint(
            join_with_adaptive_skew(
                prefixed, broadcast_if_small(pending), ["origin", "prefix"], "inner"
            )
            .where("size > 0")
            .groupBy(*_MIX_KEYS, "need", shiftright("draw", shift).alias("bucket"))
            .agg(
                *map(
                    expr, ("sum(size) AS size", "min(draw) AS low", "max(draw) AS high")
                )
            )
            .withColumn("need", col("need") - (cumulative_size - col("size")))
            .where("need >= 0 AND need < size")
        )
        threshold = expr("low + IF(2 * need >= size, 1, 0) AS threshold")
        results.append(boundaries.where("low = high").select(*_MIX_KEYS, threshold))
        pending = boundaries.where("low < high").selectExpr(
            *_MIX_KEYS, "need", "bucket AS prefix"
        )
        if pending.isEmpty():
            break
    return reduce(DataFrame.union, results)
