"""MLlib models for flat valuation, deadline slippage risk and market segmentation."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    crc32,
    date_format,
    exp,
    expr,
    greatest,
    isnull,
    lead,
    least,
    lit,
    log,
    percentile_approx,
    row_number,
    stddev_pop,
    when,
)

from brickyard.analytics.calendar import item_history_window
from brickyard.functions.measures import parse_leading_decimal
from brickyard.functions.text import normalize_words
from brickyard.operators.keyed import broadcast_if_small, join_with_adaptive_skew
from brickyard.records import typed
from brickyard.records.typed import (
    ITEM_KEYS,
    deduplicate_crawl_urls,
    get_latest_per_url,
    main_text,
)
from brickyard.session import run_concurrently
from brickyard.sources.tables import read_table
from brickyard.workspace import checkpoint

# Prices this far from the site median are assumed to be typos and excluded from training.
_MAX_LOG_DEVIATION = math.log(4)
# Smoothing strength: at this many examples, a builder's rate and the global rate have equal weight.
_PRIOR_EXAMPLES = 10
_SALES_PAUSED = "Приостановлены"


def is_holdout() -> Column:
    """Flag a deterministic 20% of URLs as the holdout set for model evaluation."""
    return crc32(col("url").cast("binary")) % 5 == 0


def _clip(value: Column, low: float, high: float) -> Column:
    return greatest(lit(low), least(lit(high), value))


def _with_site_median(flats: DataFrame) -> DataFrame:
    """Add the site's median ``level`` as ``site_level``, falling back to the global median."""
    median = percentile_approx("level", 0.5, 1000).alias("site_level")
    global_median = flats.agg(median).first()[0] or 0.0
    site_medians = broadcast_if_small(flats.groupBy("site").agg(median))
    return join_with_adaptive_skew(flats, site_medians, ["site"]).fillna(
        global_median, ["site_level"]
    )


def predict_flat_prices(flats: DataFrame, feature_columns: list[str]) -> DataFrame:
    """Add a ``predicted`` price, training on rows with a non-null ``known_price``.

    Log price per square metre is modelled as the site median, plus a linear effect of
    ``feature_columns``, plus a premium per ``complex`` that shrinks towards zero for small samples.
    """
    flats = checkpoint(flats.withColumn("level", expr("ln(known_price / area)")))
    flats = _with_site_median(flats).withColumn("label", expr("level - site_level"))
    flats = FeatureHasher(
        numFeatures=512, inputCols=feature_columns, outputCol="features"
    ).transform(flats)
    is_training = F.abs("label") < _MAX_LOG_DEVIATION
    if flats.where(is_training).isEmpty():
        flats = flats.withColumn("prediction", lit(0.0))
    else:
        regression = LinearRegression(solver="normal", regParam=1e-3)
        flats = regression.fit(flats.where(is_training)).transform(flats)

    premiums = flats.where(is_training).groupBy("site", "complex")
    premiums = premiums.agg(
        expr("sum(label - prediction) / (count(*) + 0.3) AS premium")
    )
    offset = _clip(
        expr("prediction + coalesce(premium, 0)"),
        -_MAX_LOG_DEVIATION,
        _MAX_LOG_DEVIATION,
    )
    predicted = col("area") * exp(col("site_level") + offset)
    return join_with_adaptive_skew(flats, premiums, ["site", "complex"]).withColumn(
        "predicted", predicted
    )


def flat_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict prices for price-on-request flats, and for holdout flats to evaluate the model."""
    features = {
        "house_class": col("house")[typed.HOUSE_CLASS],
        "finish": main_text(typed.FINISH),
        "rooms": typed.rooms().cast("string"),
        "ground_floor": typed.floor() == 1,
    }
    flats = get_latest_per_url(
        read_table(spark, data_dir, "flat_records"),
        price=typed.price(),
        area=typed.area(),
        complex=main_text(typed.COMPLEX_NAME),
        **features,
    )
    role = (
        when(isnull("price"), "unpriced").when(is_holdout(), "test").otherwise("train")
    )
    flats = flats.where("area IS NOT NULL").withColumns(
        {
            "role": role,
            "known_price": when(role == "train", flats.price),
            "complex": normalize_words("complex"),
            "size": log("area"),
            "month": date_format("snapshot_date", "yyyy-MM"),
        }
    )
    predictions = predict_flat_prices(flats, [*features, "size", "month"])
    return predictions.where("role != 'train'").select(
        *ITEM_KEYS, "role", "price", "predicted"
    )


def build_slippage_examples(records: DataFrame) -> DataFrame:
    """Build examples with point-in-time features and a ``slipped`` target.

    An observation is included only if both it and the complex's next observation have a due date.
    """
    observations = deduplicate_crawl_urls(
        records,
        due=typed.due_date(),
        builder=normalize_words("builder.name"),
        rating=parse_leading_decimal(col("builder.rating")),
        score=col("people.score"),
        white=col("white") == "W",
        black=col("black") == "B",
        paused=col("sales_status").eqNullSafe(_SALES_PAUSED),
    )
    window, due = item_history_window(), col("due")
    return observations.withColumns(
        {
            "slipped": lead(due).over(window) > due,
            "slipped_before": due > F.min(due).over(window),
            "first_sighting": row_number().over(window) == 1,
            "rating": expr("IF(rating BETWEEN 0 AND 10, rating, NULL)"),
            "score": expr("IF(score > 0 AND score <= 10, score, NULL)"),
        }
    ).where("slipped IS NOT NULL")


def predict_slippage_risk(examples: DataFrame) -> DataFrame:
    """Add slippage ``risk`` to ``build_slippage_examples`` rows, training on those with a ``label``."""
    examples = checkpoint(examples)
    mean_aggs = [avg(name).alias(name) for name in ("label", "rating", "score")]
    means = examples.where("label IS NOT NULL").agg(*mean_aggs).first()
    if means.label in (None, 0, 1):
        return examples.withColumn(
            "risk", lit(0.5 if means.label is None else means.label)
        )

    # Target-encode the builder using only its other complexes to avoid label leakage.
    label_counts = expr("struct(count(label) AS seen, count_if(label = 1) AS slips)")
    features = examples
    for name, keys in (("overall", ["builder"]), ("own", ["builder", *ITEM_KEYS])):
        features = join_with_adaptive_skew(
            features, examples.groupBy(*keys).agg(label_counts.alias(name)), keys
        )
    smoothed_slips = (
        expr("coalesce(overall.slips - own.slips, 0)") + _PRIOR_EXAMPLES * means.label
    )
    smoothed_total = expr("coalesce(overall.seen - own.seen, 0)") + _PRIOR_EXAMPLES
    features = features.withColumn(
        "builder_odds", log(smoothed_slips / (smoothed_total - smoothed_slips))
    )
    features = features.fillna(
        {"rating": means.rating or 0.0, "score": means.score or 0.0}
    )

    flag_columns = ["white", "black", "paused", "slipped_before", "first_sighting"]
    feature_columns = ["builder_odds", "rating", "score", *flag_columns]
    features = VectorAssembler(
        inputCols=feature_columns, outputCol="features"
    ).transform(checkpoint(features))
    model = LogisticRegression(regParam=0.02, tol=1e-4).fit(
        features.where("label IS NOT NULL")
    )
    return model.transform(features).withColumn(
        "risk", vector_to_array("probability")[1]
    )


def deadline_slip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each holdout complex's deadline slips by its next snapshot."""
    examples = build_slippage_examples(read_table(spark, data_dir, "complex_records"))
    labelled = examples.withColumn(
        "label", when(~is_holdout(), col("slipped").cast("double"))
    )
    predictions = predict_slippage_risk(labelled).where(is_holdout())
    return predictions.select(*ITEM_KEYS, "snapshot_date", "slipped", "risk")


def segment(
    items: DataFrame, features: list[Column], k: int, n_init: int = 5
) -> DataFrame:
    """Assign a ``segment`` using the best of ``n_init`` k-means runs on standardized features."""
    items = checkpoint(items)
    stats = items.agg(
        *[array(avg(f), stddev_pop(f), F.min(f), F.max(f)) for f in features]
    )
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev, low, high) in zip(
            features, stats.first(), strict=True
        )
        if low != high
    ]
    if not scaled_features:
        return items.withColumn("segment", lit(0))

    items = items.withColumn("point", array(*scaled_features))
    points = checkpoint(items.groupBy("point").count())
    points = points.withColumn("features", array_to_vector("point"))

    def fit(seed: int):
        k_means = KMeans(
            k=k, seed=seed, tol=0.01, weightCol="count", predictionCol="segment"
        )
        # Only random initialization guarantees k initial centres when there are barely k points.
        return k_means.setInitMode("k-means||" if seed else "random").fit(points)

    def model_sort_key(model) -> tuple[int, float]:
        return -sum(map(bool, model.summary.clusterSizes)), model.summary.trainingCost

    best_model = min(
        run_concurrently(items.sparkSession, fit, range(n_init)), key=model_sort_key
    )
    return best_model.transform(items.withColumn("features", array_to_vector("point")))


def complex_segments(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Cluster complexes into ``k`` market segments by floor count, ceiling height and flat count."""
    complexes = get_latest_per_url(
        read_table(spark, data_dir, "complex_records"), **typed.complex_sizes()
    )
    valid_complexes = complexes.where(
        "floors_max > 0 AND ceiling_m > 0 AND apartments > 0"
    )
    features = [col("floors_max"), col("ceiling_m"), log("apartments")]
    return segment(valid_complexes, features, k).select(*ITEM_KEYS, "segment")
