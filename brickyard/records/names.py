"""Latin transliterations of labels and of complex, builder and station names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    map_keys,
    posexplode,
    printf,
)

from brickyard.functions.maps import drop_null_values
from brickyard.functions.text import ascii_lower, transliterate
from brickyard.operators.keyed import join_with_adaptive_skew
from brickyard.operators.naming import assign_column_names
from brickyard.records.flats import HOUSE_PREFIX, MAIN_PREFIX
from brickyard.sources.tables import read_table

# Per map column, format strings for the source keys generated from each label when publishing.
_FLAT_KEYS = {"main": [f"{MAIN_PREFIX}%s"], "house": [f"{HOUSE_PREFIX}%s"]}
_COMPLEX_KEYS = {
    "expert": ["Экспертный рейтинг.%s"],
    "deadline": ["%s.Статус", "%s.Количество корпусов"],
    "people.criteria": [
        "Народный рейтинг.Детальный рейтинг.%s.Оценка",
        "Народный рейтинг.Детальный рейтинг.%s.Максимально возможная оценка",
    ],
}


def _source_keys(
    records: DataFrame, job: str, patterns: dict[str, list[str]]
) -> DataFrame:
    def get_labels(map_col: str) -> Column:
        return map_keys(drop_null_values(map_col))

    return (
        records.select(
            posexplode(array(*map(get_labels, patterns))).alias("map", "labels")
        )
        .select("map", explode("labels").alias("label"))
        .distinct()
        .select(
            "label", explode(lit(list(patterns.values()))[col("map")]).alias("pattern")
        )
        .select(lit(job).alias("job"), printf("pattern", "label").alias("source_key"))
    )


def published_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every column derived from the records' labels, with its unique Latin name."""
    flats = read_table(spark, data_dir, "flat_records")
    complexes = read_table(spark, data_dir, "complex_records")
    flat_keys = _source_keys(flats, "flats", _FLAT_KEYS)
    return assign_column_names(
        flat_keys.union(_source_keys(complexes, "complexes", _COMPLEX_KEYS)), "job"
    )


def transliterate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transliterate complex, builder and station names, and count case-insensitive collisions."""
    stack_expr = "stack(3, 'complex', name, 'builder', builder.name, 'station', metro) AS (kind, name)"
    names = (
        read_table(spark, data_dir, "complex_records")
        .selectExpr(stack_expr)
        .where("name IS NOT NULL")
        .distinct()
        .withColumn("latin", transliterate("name"))
        .withColumn("spelling", ascii_lower("latin"))
    )
    spelling_counts = names.groupBy("kind", "spelling").agg(count("*").alias("alike"))
    return join_with_adaptive_skew(names, spelling_counts, ["kind", "spelling"]).select(
        "kind", "name", "latin", "alike"
    )
