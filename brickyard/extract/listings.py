"""Extract advertised totals, pagination and links to flats and complexes from listing pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    call_function,
    col,
    concat,
    get,
    inline_outer,
    lit,
    struct,
    transform,
    when,
)

from brickyard.extract.blocks import extract_fetch_fields
from brickyard.functions.text import parse_int, parse_spaced_int, strip
from brickyard.operators.elements import (
    Attribute,
    Count,
    Every,
    Field,
    First,
    Record,
    Text,
    extract_fields,
)
from brickyard.operators.validation import first_failure_reason
from brickyard.sources.archive import read_listings
from brickyard.sources.tables import read_sites

FLATS_PER_PAGE = 60


def _enumerate_links(hrefs: Column) -> Column:
    return transform(
        hrefs, lambda href, pos: struct(pos.alias("pos"), href.alias("href"))
    )


def _parse_linked_cards(cards: Column) -> Column:
    """Parse cards, dropping adverts (no title link). Dropped cards still count towards ``pos``."""

    def parse_card(card: Column, pos: Column) -> Column:
        parsed = struct(
            pos.alias("pos"),
            strip(card["link"]["text"]).alias("name"),
            strip(card["link"]["href"]).alias("href"),
            when(card["white"] > 0, "W").otherwise("").alias("white"),
            when(card["black"] > 0, "B").otherwise("").alias("black"),
        )
        return when(card["link"].isNotNull(), parsed)

    return array_compact(transform(cards, parse_card))


# CSS selectors for a complex card's title link and its whitelist and blacklist badges.
_CARD = Record(
    link=First(
        "div.nwb-list-item__title",
        First("a", Record(text=Text(), href=Attribute("href"))),
    ),
    white=Count('span[class="badge badge-white-list button spl"]'),
    black=Count('span[class="badge badge-black-list button spl"]'),
)

# The first count on a flats listing belongs to the page header; the second is the total.
FLAT_TOTAL = Field(
    Every("span.count", Text(), first=2),
    lambda counts: parse_spaced_int(get(counts, 1)),
)
FLAT_LINKS = Field(
    Every('a[class="title bind-click"]', Attribute("href")), _enumerate_links
)
COMPLEX_CARDS = Field(Every("div.nwb-list-item", _CARD), _parse_linked_cards)
PAGER_LAST_PAGE = Field(
    Every("div.page", Text(), last=1), lambda items: parse_int(get(items, 0))
)


def _get_pagination_error(items: Column) -> Column:
    last_page = PAGER_LAST_PAGE.decode(items)
    return first_failure_reason(
        {"no_pager": last_page.isNull(), "past_end": col("page_num") > last_page}
    )


# Sites return the last page's cards for out-of-range page numbers, so those pages must be excluded.
PAGINATION_ERROR = Field(PAGER_LAST_PAGE.capture, _get_pagination_error)


def last_flats_page(total: Column, page_size: int = FLATS_PER_PAGE) -> Column:
    """Return the last page to crawl for ``total`` flats. This may be an extra, empty page."""
    return call_function("div", total, lit(page_size)) + 1


def explode_links(listings: DataFrame) -> DataFrame:
    """Explode ``links`` into one row per link, keeping the listing's other columns."""
    return (
        listings.select("*", inline_outer("links"))
        .where("pos IS NOT NULL")
        .drop("links")
    )


def detail_url() -> Column:
    """Concatenate the site's ``root`` and ``href`` without normalizing, to match fetched URLs."""
    return concat("root", "href")


def listing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the advertised flat count and last page number for each fetched flats listing."""
    totals = extract_fetch_fields(
        read_listings(spark, data_dir, "flats"), total=FLAT_TOTAL
    )
    return totals.withColumn("last_page", last_flats_page(col("total")))


def pager_last_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the last page number per complexes listing fetch and flag out-of-range pages."""
    fetches = read_listings(spark, data_dir, "complexes").select(
        "fetch_id", "page_num", "html"
    )
    return extract_fields(fetches, {"last_page": PAGER_LAST_PAGE}).selectExpr(
        "fetch_id", "last_page", "page_num > last_page AS past_end"
    )


def flat_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract flat links from each fetched flats listing. ``url`` is null for unknown sites."""
    fetches = read_listings(spark, data_dir, "flats").select("fetch_id", "site", "html")
    listings = extract_fields(fetches, {"links": FLAT_LINKS})
    links = explode_links(listings.join(read_sites(spark, data_dir), "site", "left"))
    return links.select("fetch_id", "pos", "href", detail_url().alias("url"))


def complex_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract complex names, links and list badges from each fetched complexes listing."""
    return explode_links(
        extract_fetch_fields(
            read_listings(spark, data_dir, "complexes"), links=COMPLEX_CARDS
        )
    )
