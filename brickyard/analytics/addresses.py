"""Resolve free-text addresses to buildings and match flats to their complexes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, isnull, struct, trim, when

from brickyard.functions.addresses import building
from brickyard.functions.text import normalize_words
from brickyard.operators.keyed import get_earliest_records, join_with_adaptive_skew
from brickyard.records.flats import ADDRESS
from brickyard.records.typed import COMPLEX_NAME, ITEM_KEYS, main_text
from brickyard.sources.tables import read_table
from brickyard.workspace import checkpoint

# Join keys for matching a flat to a complex, in priority order.
_MATCH_KEYS_SQL = """stack(3,
    1, 'name_and_address', concat(name, '|', building),
    2, 'name', name,
    3, 'address', building) AS (rank, matched_by, clue)"""


def _get_latest_name_and_building(
    records: DataFrame, name: Column, address: Column
) -> DataFrame:
    """Return each item's name and building, using its latest non-blank name and address."""

    def latest_non_blank(column: str) -> Column:
        dated_value = when(trim(column) != "", struct("snapshot_date", column))
        return F.max(dated_value)[column].alias(column)

    observations = records.select(
        *ITEM_KEYS, "snapshot_date", name.alias("name"), address.alias("address")
    )
    items = observations.groupBy(*ITEM_KEYS).agg(
        latest_non_blank("name"), latest_non_blank("address")
    )
    return items.withColumns(
        {"name": normalize_words("name"), "building": building(col("address"))}
    )


def resolve_addresses(flat_records: DataFrame, complex_records: DataFrame) -> DataFrame:
    """Return one row per flat and per complex, with its ``building`` and ``complex_url``.

    Each flat uses the highest-priority key that matches any complex on its site. If the match is
    unique, the flat is linked to that complex and ``matched_by`` names the key. Otherwise the flat
    is 'ambiguous' or 'unmatched'.
    """
    flat_address = array_join(col("main")[ADDRESS], ", ")
    flats = _get_latest_name_and_building(
        flat_records, main_text(COMPLEX_NAME), flat_address
    )
    complexes = checkpoint(
        _get_latest_name_and_building(
            complex_records, col("name"), col("address.address")
        )
    )
    complexes_by_key = (
        complexes.selectExpr(*ITEM_KEYS, _MATCH_KEYS_SQL)
        .where("clue IS NOT NULL")
        .groupBy("site", "rank", "clue")
        .agg(count("*").alias("candidates"), F.min("url").alias("complex_url"))
    )
    match_attempts = join_with_adaptive_skew(
        flats.selectExpr("*", _MATCH_KEYS_SQL),
        complexes_by_key,
        ["site", "rank", "clue"],
    )
    best_matches = get_earliest_records(
        match_attempts.withColumn("failed", isnull("candidates")),
        ITEM_KEYS,
        ["failed", "rank"],
    )
    common_columns = [*ITEM_KEYS, "address", "building"]
    return best_matches.selectExpr(
        "'flat' AS kind",
        *common_columns,
        "IF(candidates = 1, complex_url, NULL) AS complex_url",
        """CASE WHEN failed THEN 'unmatched' WHEN candidates > 1 THEN 'ambiguous'
                ELSE matched_by END AS matched_by""",
    ).union(complexes.selectExpr("'complex'", *common_columns, "url", "'itself'"))


def address_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all addresses to buildings, linking flats whose complex is unnamed or ambiguous."""
    return resolve_addresses(
        read_table(spark, data_dir, "flat_records"),
        read_table(spark, data_dir, "complex_records"),
    )
