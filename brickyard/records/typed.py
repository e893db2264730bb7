"""Typed fact tables for flats and complexes: one row per URL and crawl, with numbers parsed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_min, col, expr, map_keys, when

from brickyard.functions import measures
from brickyard.functions.fragments import get_fragment
from brickyard.functions.maps import drop_null_values
from brickyard.operators.keyed import get_earliest_records
from brickyard.records.flats import METRO, PRICE
from brickyard.sources.tables import DETAIL_KEYS, read_table

# Identifies a flat or complex across snapshots.
ITEM_KEYS = ("site", "url")

# Flat attribute labels and the room count value for studios, as they appear on the page.
COMPLEX_NAME = "Жилой комплекс"
BUILDING = "Корпус"
FLOOR = "Этаж"
AREA = "Площадь"
ROOMS = "Комнат"
FINISH = "Отделка"
HOUSE_CLASS = "Класс жилья"
STUDIO = "Студия"


def deduplicate_crawl_urls(records: DataFrame, **columns: Column) -> DataFrame:
    """Deduplicate URLs within each crawl, selecting ``columns`` from the first listing position."""
    aliased_cols = [value.alias(name) for name, value in columns.items()]
    projected = records.select(*DETAIL_KEYS, "page_num", "pos", *aliased_cols)
    return get_earliest_records(projected, DETAIL_KEYS, ["page_num", "pos"]).drop(
        "page_num", "pos"
    )


def get_latest_per_url(records: DataFrame, **columns: Column) -> DataFrame:
    """Return each URL's ``deduplicate_crawl_urls`` row from the latest crawl containing it."""
    aliased_cols = [value.alias(name) for name, value in columns.items()]
    sort_key = expr("struct(-unix_date(snapshot_date), page_num, pos) AS order")
    return get_earliest_records(
        records.select(*DETAIL_KEYS, sort_key, *aliased_cols), ITEM_KEYS, ["order"]
    ).drop("order")


def main_text(label: str, place: int = 1) -> Column:
    """Return the fragment at position ``place`` of a flat's main attribute."""
    return get_fragment(col("main")[label], place)


def price() -> Column:
    return measures.roubles(main_text(PRICE))


def area() -> Column:
    return measures.square_metres(main_text(AREA))


def rooms() -> Column:
    text = main_text(ROOMS)
    return when(text == STUDIO, 0).otherwise(measures.leading_small_int(text))


def floor() -> Column:
    return measures.leading_small_int(main_text(FLOOR))


def due_date() -> Column:
    """Parse a complex's due date from the non-null deadline whose heading sorts first."""
    heading = array_min(map_keys(drop_null_values("deadline")))
    return measures.quarter_start(col("deadline")[heading]["status"])


def complex_sizes() -> dict[str, Column]:
    floors = measures.integers_in(col("floors"))
    return {
        "apartments": measures.leading_count(col("apartments")),
        "votes": measures.leading_count(col("people.votes")),
        "floors_min": array_min(floors),
        "floors_max": array_max(floors),
        "ceiling_m": measures.parse_leading_decimal(col("ceiling_height")),
    }


def flat_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the flats' display text into a typed table of offers, one per flat and snapshot."""
    offers = deduplicate_crawl_urls(
        read_table(spark, data_dir, "flat_records"),
        price=price(),
        area=area(),
        rooms=rooms(),
        floor=floor(),
        complex_name=main_text(COMPLEX_NAME),
        station=main_text(METRO),
    )
    measure_exprs = ["price", "area", "price / area AS price_per_m2", "rooms", "floor"]
    return offers.selectExpr(*DETAIL_KEYS, *measure_exprs, "complex_name", "station")


def complex_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the complexes' display text into coordinates, due dates and numeric measures."""
    measure_cols = complex_sizes()
    return deduplicate_crawl_urls(
        read_table(spark, data_dir, "complex_records"),
        position=measures.position(col("address.gps")),
        due_date=due_date(),
        **measure_cols,
    ).select(*DETAIL_KEYS, "position.*", "due_date", *measure_cols)
