"""Profile pages from any site by extracting the heading, advert, navigation and article size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size

from brickyard.functions.text import strip
from brickyard.operators.elements import (
    Attribute,
    Count,
    Every,
    Field,
    First,
    Fragments,
    Text,
    extract_fields,
)
from brickyard.sources.tables import read_documents

OUTLINE_FIELDS = {
    "heading": Field(First("h1", Text())),
    "ad": Field(First("div.ad", Text()), strip),
    "nav_hrefs": Field(
        First("nav", Every("a[href]", Attribute("href"))),
        lambda hrefs: array_join(hrefs, "|"),
    ),
    "paragraphs": Field(First("article", Count("p"))),
    "fragments": Field(First("article", Fragments()), array_size),
}


def page_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract an outline of each page in the ``pages`` table, tolerating malformed HTML."""
    pages = read_documents(spark, data_dir, "pages").select("page_id", "html")
    return extract_fields(pages, OUTLINE_FIELDS)
