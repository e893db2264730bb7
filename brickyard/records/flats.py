"""Convert flat records between typed rows, batch objects and cleaned, published columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    create_map,
    element_at,
    explode_outer,
    get,
    lit,
    map_concat,
    map_filter,
    replace,
    struct,
    substring_index,
    transform_values,
    when,
)

from brickyard.functions.fragments import parse_json_fragments, one_line
from brickyard.functions.maps import prefix_keys, drop_null_values
from brickyard.functions.variants import as_map, merge_to_json
from brickyard.operators.naming import expand_cells_to_columns
from brickyard.sources.tables import POSITION_KEYS, read_table
from brickyard.workspace import stage

# Batch file keys and prefixes for flat attributes, and the labels that get dedicated columns.
MAIN_PREFIX = "main_"
HOUSE_PREFIX = "sub_"
PREFIXES = {"main": MAIN_PREFIX, "house": HOUSE_PREFIX}
DESCRIPTION_KEY = "desc_Описание квартиры"
ADDRESS = "Адрес"
METRO = "Метро"
PRICE = "Цена"
DEADLINE = "Срок сдачи"

# Columns present in every published flats table, regardless of the labels on its pages.
FLAT_COLUMNS = (
    "main_Adres",
    "desc_Opisanie_kvartiry",
    "main_Metro_stancia",
    "main_Metro_vrema",
    "main_Metro_dop",
    "main_Cena_vsego",
    "main_Cena_metr",
    "main_Srok_sdaci_tekusij",
    "main_Srok_sdaci_perenos",
    "main_Srok_sdaci_izmenenia",
)
_CLEANED_LABELS = (ADDRESS, METRO, PRICE, DEADLINE)


def _coalesce_to_empty(*values: Column) -> list[Column]:
    return [coalesce(value, lit("")) for value in values]


def _last_if_multiple(items: Column) -> Column:
    return when(array_size(items) > 1, element_at(items, -1))


def split_metro(fragments: Column) -> list[Column]:
    """Extract station, travel time and travel mode from the first, second and last fragments."""
    items = array_compact(fragments)
    return _coalesce_to_empty(get(items, 0), get(items, 1), _last_if_multiple(items))


def split_price(fragments: Column) -> list[Column]:
    """Extract total and per-square-metre prices (first and last lines), removing parentheses."""
    lines = array_join(fragments, "\n")
    for old, new in {"(": "", ")": "", "\t": "\n", "\r": "\n"}.items():
        lines = replace(lines, lit(old), lit(new))
    return _coalesce_to_empty(
        substring_index(lines, "\n", 1), substring_index(lines, "\n", -1)
    )


def split_deadline(fragments: Column) -> list[Column]:
    """Extract the current deadline (one fragment) or a postponed deadline and its change note."""
    items = array_compact(fragments)
    first = get(items, 0)
    count = array_size(items)
    return _coalesce_to_empty(
        when(count == 1, replace(first, lit("["))),
        when(count > 1, first),
        _last_if_multiple(items),
    )


def _cleaned_columns(
    get_main_attribute: Callable[[str], Column], description: Column
) -> dict[str, Column]:
    values = [
        one_line(get_main_attribute(ADDRESS)),
        one_line(description),
        *split_metro(get_main_attribute(METRO)),
        *split_price(get_main_attribute(PRICE)),
        *split_deadline(get_main_attribute(DEADLINE)),
    ]
    return dict(zip(FLAT_COLUMNS, values, strict=True))


def explode_attributes(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode attributes into ``field`` (prefixed label) and ``value`` ('|'-joined fragments)."""

    def explode_group(group: str, value_expr: Column) -> DataFrame:
        field = concat(lit(PREFIXES[group]), "key").alias("field")
        entries = records.select(*passthrough_cols, explode_outer(group)).where(
            "value IS NOT NULL"
        )
        return entries.select(*passthrough_cols, field, value_expr.alias("value"))

    return explode_group("main", array_join("value", "|")).union(
        explode_group("house", col("value"))
    )


def _typed_cleaned_columns() -> dict[str, Column]:
    return _cleaned_columns(lambda label: col("main")[label], col("description"))


def clean_flats(records: DataFrame) -> DataFrame:
    """Replace the raw attributes of typed records with ``FLAT_COLUMNS``."""
    return records.withColumns(_typed_cleaned_columns()).drop("description", *PREFIXES)


def attribute_cells(excluded_labels: Sequence[str] = ()) -> Column:
    """Map a typed record's prefixed labels to text, omitting ``excluded_labels`` from ``main``."""
    main = map_filter(
        "main", lambda label, items: items.isNotNull() & ~label.isin(*excluded_labels)
    )
    texts = transform_values(main, lambda _, items: one_line(items))
    groups = prefix_keys(texts, MAIN_PREFIX), prefix_keys(
        drop_null_values("house"), HOUSE_PREFIX
    )
    return map_concat(*[coalesce(group, create_map()) for group in groups])


def publish_flats(records: DataFrame) -> DataFrame:
    """Flatten typed records into a wide table: ``FLAT_COLUMNS`` plus a column per other label."""
    cleaned = clean_flats(records.withColumn("cells", attribute_cells(_CLEANED_LABELS)))
    return expand_cells_to_columns(cleaned.drop("href"))


def flat_cells(objects: DataFrame) -> DataFrame:
    """Flatten each batch ``object`` into ``FLAT_COLUMNS`` and a ``cells`` map of other keys."""

    def format_value(key: Column, items: Column) -> Column:
        is_house = key.startswith(HOUSE_PREFIX)
        return when(is_house, array_join(items, ", ")).otherwise(one_line(items))

    fields = col("object")
    decoded = transform_values(
        as_map(fields), lambda _, value: parse_json_fragments(value)
    )
    cleaned_cols = _cleaned_columns(
        lambda label: fields[MAIN_PREFIX + label], fields[DESCRIPTION_KEY]
    )
    extracted_keys = [
        DESCRIPTION_KEY,
        *(MAIN_PREFIX + label for label in _CLEANED_LABELS),
    ]
    cells = transform_values(
        map_filter(fields, lambda key, _: ~key.isin(extracted_keys)), format_value
    )
    flats = objects.withColumn("object", decoded).withColumns(
        cleaned_cols | {"cells": cells}
    )
    return stage(flats.drop("object"))


def flat_as_json() -> Column:
    """Serialize a typed record to batch JSON. Main attributes with 0-1 fragments become strings."""
    main = transform_values("main", lambda _, fragments: array_compact(fragments))
    multi_valued = map_filter(main, lambda _, items: array_size(items) > 1)
    single_valued = map_filter(main, lambda _, items: array_size(items) <= 1)
    texts = transform_values(single_valued, lambda _, items: array_join(items, ""))
    return merge_to_json(
        prefix_keys(texts, MAIN_PREFIX),
        prefix_keys(multi_valued, MAIN_PREFIX),
        struct(array_compact("description").alias(DESCRIPTION_KEY)),
        prefix_keys(drop_null_values("house"), HOUSE_PREFIX),
    )


def clean_flat_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the stored flat records: join text lists and split metro, price and deadline."""
    return clean_flats(read_table(spark, data_dir, "flat_records")).dropDuplicates(
        POSITION_KEYS
    )
