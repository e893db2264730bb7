"""Convert complex records between typed rows, nested batch objects and published columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, is_variant_null, lit, struct

from brickyard.functions.maps import drop_null_values
from brickyard.functions.variants import as_number, as_text, get_path, merge_to_json
from brickyard.operators.naming import latin_name, transliterate_columns
from brickyard.operators.reshape import (
    flatten_nested,
    leaves_to_map,
    extract_json_leaves,
)

# Maps each typed column to its batch file key. Keys match the files exactly, including typos.
SOURCE_KEYS = {
    "name": "Наименование комплекса",
    "href": "Ссылка",
    "white": "В белом списке",
    "black": "В чёрном списке",
    "expert": "Экспертный рейтинг",
    "people": "Народный рейтинг",
    "builder": "Застройщик",
    "address": "Адрес",
    "metro": "Метро",
    "sales_status": "Статус продаж",
    "apartments": "Квартиры",
    "floors": "Этажей",
    "ceiling_height": "Высота потолков",
    "project_type": "Тип проекта",
    "parking": "Парковка",
    "description": "О жилищном комплексе",
}
# Batch file schemas for nested values. Field order matches the typed columns.
_SOURCE_TYPES = {
    "people": """struct<
        `Количество оценивших`: string,
        `Агрегированый рейтинг`: double,
        `Максимально возможный агрегированный рейтинг`: bigint,
        `Детальный рейтинг`:
            map<string, struct<`Оценка`: double, `Максимально возможная оценка`: bigint>>>""",
    "builder": "struct<`Название`: string, `Рейтинг`: string>",
    "address": "struct<`Адрес`: string, `GPS`: string>",
    "deadline": "map<string, struct<`Статус`: string, `Количество корпусов`: string>>",
}

OVERALL_SCORE = ("Народный рейтинг", "Агрегированый рейтинг")
# Source paths and data types of the columns present in every published complexes table.
_FIXED_PATH_TYPES = {
    ("Наименование комплекса",): "string",
    ("Ссылка",): "string",
    ("В белом списке",): "string",
    ("В чёрном списке",): "string",
    ("Экспертный рейтинг", "экология"): "string",
    OVERALL_SCORE: "double",
    ("Народный рейтинг", "Детальный рейтинг", "Место", "Оценка"): "double",
    ("Застройщик", "Название"): "string",
    ("Застройщик", "Рейтинг"): "string",
    ("Адрес", "Адрес"): "string",
    ("Адрес", "GPS"): "string",
    ("Статус продаж",): "string",
    ("Срок сдачи", "Статус"): "string",
    ("О жилищном комплексе",): "string",
}
_FIXED_KEY_TYPES = {
    ".".join(path): data_type for path, data_type in _FIXED_PATH_TYPES.items()
}
COMPLEX_COLUMNS = tuple(map(latin_name, _FIXED_KEY_TYPES))


def _to_source_value(column: str) -> Column:
    """Cast a typed column to its batch file schema, dropping null map entries."""
    value = col(column)
    if column in ("expert", "deadline"):
        value = drop_null_values(value)
    elif column == "people":
        value = value.withField("criteria", drop_null_values("people.criteria"))
    return value.cast(_SOURCE_TYPES[column]) if column in _SOURCE_TYPES else value


def _to_source_record() -> Column:
    return struct(
        *[_to_source_value(column).alias(key) for column, key in SOURCE_KEYS.items()]
    )


def complex_as_json() -> Column:
    """Serialize a typed record to batch JSON, with deadline headings as top-level keys."""
    return merge_to_json(_to_source_record(), _to_source_value("deadline"))


def publish_complexes(records: DataFrame) -> DataFrame:
    """Flatten typed records into a wide table with one column per nested field path."""
    passthrough_cols = records.drop(*SOURCE_KEYS, "deadline").columns
    nested = records.select(
        *passthrough_cols,
        _to_source_record().alias("record"),
        _to_source_value("deadline").alias("deadline")
    )
    flattened = flatten_nested(nested, prefixes={"record": "", "deadline": ""})
    missing_cols = [
        lit(None).cast(data_type).alias(key)
        for key, data_type in _FIXED_KEY_TYPES.items()
        if key not in flattened.columns
    ]
    return transliterate_columns(
        flattened.select("*", *missing_cols),
        stable=[*passthrough_cols, *_FIXED_KEY_TYPES],
    )


def complex_cells(objects: DataFrame, keep_nulls: bool = True) -> DataFrame:
    """Flatten each batch ``object`` into ``COMPLEX_COLUMNS`` and a ``cells`` map of other paths."""

    def is_cell(leaf: Column) -> Column:
        passes_null_filter = (
            lit(keep_nulls)
            | ~is_variant_null(leaf["value"]) & leaf["value"].isNotNull()
        )
        return passes_null_filter & ~leaf["path"].isin(*_FIXED_KEY_TYPES)

    decoders = {"string": as_text, "double": as_number}
    fixed_cols = [
        decoders[data_type](get_path("object", *path)).alias(name)
        for name, (path, data_type) in zip(
            COMPLEX_COLUMNS, _FIXED_PATH_TYPES.items(), strict=True
        )
    ]
    flattened = extract_json_leaves(
        objects, col("object"), [*objects.drop("object").columns, *fixed_cols]
    )
    return flattened.withColumn(
        "cells", leaves_to_map(F.filter("leaves", is_cell))
    ).drop("leaves")
