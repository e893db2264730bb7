"""Extract main attributes, description, house attributes and similar-flat links from flat pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, explode_outer, flatten, lit, transform

from brickyard.extract.blocks import (
    labelled_values,
    extract_fetch_fields,
    first_missing_block,
)
from brickyard.functions.text import strip
from brickyard.operators.elements import Attribute, Every, Field, First, Fragments, Text
from brickyard.records.flats import HOUSE_PREFIX, MAIN_PREFIX
from brickyard.sources.tables import read_documents

# CSS selectors for the blocks of a flat page.
_ABOUT_SELECTOR = "div#info-about"
_DESCRIPTION_SELECTOR = "div#bottom-text"
_HOUSE_SELECTOR = 'div[class="card-info gkh_house_info"]'

FLAT_FIELDS = {
    "main": labelled_values(_ABOUT_SELECTOR, "div.name", "div.value", Fragments()),
    "description": Field(First(_DESCRIPTION_SELECTOR, Fragments())),
    "house": labelled_values(
        _HOUSE_SELECTOR,
        "div.field_header",
        "div.field_value",
        Text(),
        lambda texts: transform(texts, strip),
    ),
    "reason": first_missing_block(
        no_info_about=_ABOUT_SELECTOR, no_bottom_text=_DESCRIPTION_SELECTOR
    ),
}
SIMILAR_HREFS = Field(
    Every("div.similar", Every("a[href]", Attribute("href"))), flatten
)


def _extract_flat_field(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return extract_fetch_fields(
        read_documents(spark, data_dir, "flat_pages"), **{name: FLAT_FIELDS[name]}
    )


def _attributes(
    spark: SparkSession, data_dir: str, map_column: str, prefix: str
) -> DataFrame:
    return (
        _extract_flat_field(spark, data_dir, map_column)
        .select("fetch_id", explode_outer(map_column))
        .where("key IS NOT NULL")
        .select("fetch_id", concat(lit(prefix), "key").alias("field"), "value")
    )


def flat_main_attrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main attributes from each fetched flat page, joining fragments with '|'."""
    return _attributes(spark, data_dir, "main", MAIN_PREFIX).selectExpr(
        "fetch_id",
        "field",
        "array_size(value) AS fragments",
        "array_join(value, '|') AS value",
    )


def flat_house_attrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the building attributes from each fetched flat page that has them."""
    return _attributes(spark, data_dir, "house", HOUSE_PREFIX)


def flat_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the description from each fetched flat page, joining fragments with '|'."""
    return _extract_flat_field(spark, data_dir, "description").selectExpr(
        "fetch_id",
        "array_size(description) AS fragments",
        "array_join(description, '|') AS description",
    )
