"""Extract ratings, builder, address, other parameters, deadline and description from complex pages.

Each labelled parameter has an extractor. Fields are parsed independently: if a required element is
missing, that whole field is null and the others are unaffected.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    explode_outer,
    expr,
    forall,
    get,
    inline,
    isnotnull,
    lit,
    lower,
    map_from_arrays,
    size,
    split,
    struct,
    transform,
    when,
)

from brickyard.extract.blocks import extract_fetch_fields, first_missing_block
from brickyard.functions.maps import bind, zip_to_map
from brickyard.functions.measures import star_score
from brickyard.functions.text import squash, strip
from brickyard.operators.elements import (
    Attribute,
    Capture,
    Count,
    Every,
    Field,
    First,
    Labelled,
    Record,
    Text,
    extract_fields,
)
from brickyard.session import session_settings
from brickyard.sources.archive import extract_latest_fetches
from brickyard.sources.tables import CRAWL_KEYS, DETAIL_KEYS, read_documents

# Site markup: the parameters block, the rating criteria and the topic/grade separator.
_PARAMETERS_SELECTOR = "div#parameters-block"
_CRITERIA = ("location", "project", "risks")
_EM_DASH = "—"


class Extractor(NamedTuple):
    """Populates ``column`` by applying ``field`` to the value of one labelled parameter.

    An invalid cast, a missing element or a division by zero produces null instead of failing the
    job. The field must not raise errors explicitly, for example with ``raise_error``.
    """

    column: str
    field: Field


def _capture_stars(caption_selector: str) -> Record:
    return Record(
        caption=First(caption_selector, Text()),
        on=Count("div.on"),
        off=Count("div.off"),
        stars=Count('div[class*="star "]'),
    )


def _score_columns(stars: Column) -> list[Column]:
    return [
        star_score(stars["on"], stars["off"], stars["stars"]).alias("score"),
        stars["stars"].cast("bigint").alias("max"),
    ]


def _parse_expert_grades(popups: Column) -> Column:
    def build_grade_map(pairs: Column) -> Column:
        topics = transform(pairs, lambda pair: squash(pair[0]))
        grades = transform(pairs, lambda pair: squash(pair[1]))
        return when(
            forall(pairs, lambda pair: size(pair) == 2), zip_to_map(topics, grades)
        )

    return bind(
        transform(popups, lambda text: split(lower(text), _EM_DASH)), build_grade_map
    )


def _parse_criteria(found: Column) -> Column:
    def build_score_map(blocks: Column) -> Column:
        labels = transform(blocks["caption"], squash)
        scores = transform(blocks, lambda block: struct(*_score_columns(block)))
        return when(forall(blocks["caption"], isnotnull), zip_to_map(labels, scores))

    return bind(array(*[found[criterion] for criterion in _CRITERIA]), build_score_map)


def _parse_visitor_rating(found: Column) -> Column:
    def null_if_incomplete(rating: Column) -> Column:
        return when(
            rating["votes"].isNotNull() & rating["criteria"].isNotNull(), rating
        )

    votes = squash(found["overall"]["caption"])
    criteria = _parse_criteria(found["criteria"])
    fields = (
        votes.alias("votes"),
        *_score_columns(found["overall"]),
        criteria.alias("criteria"),
    )
    return bind(struct(*fields), null_if_incomplete)


def _parse_builder(found: Column) -> Column:
    name = squash(found["name"])
    rating = coalesce(squash(found["rating"]), lit(""))
    return when(
        found["name"].isNotNull(), struct(name.alias("name"), rating.alias("rating"))
    )


def _parse_address(found: Column) -> Column:
    address = struct(
        squash(found["address"]).alias("address"), squash(found["gps"]).alias("gps")
    )
    return when(found["address"].isNotNull() & found["gps"].isNotNull(), address)


def _parse_deadline(spans: Column) -> Column:
    heading, status, buildings = (strip(get(spans, index)) for index in range(3))
    state = struct(
        status.alias("status"), coalesce(buildings, lit("")).alias("buildings")
    )
    return when(array_size(spans) >= 2, create_map(heading, state))


CRITERIA = Field(
    Record(
        **{
            criterion: First(
                f'div[class="criterion {criterion}"]',
                _capture_stars("div.criterion_label"),
            )
            for criterion in _CRITERIA
        }
    ),
    _parse_criteria,
)
_EXPERT_RATING = Field(
    Every("a[data-popup-text]", Attribute("data-popup-text")), _parse_expert_grades
)
_VISITOR_RATING = Field(
    Record(
        overall=First("div.aggregate", _capture_stars("div.count")),
        criteria=CRITERIA.capture,
    ),
    _parse_visitor_rating,
)
_BUILDER = Field(
    Record(
        name=First("a.link", Text()),
        rating=First('span[class*="builder-rating"]', Text()),
    ),
    _parse_builder,
)
_ADDRESS = Field(
    Record(address=First("p", Text()), gps=First('a[class*="gps"]', Text())),
    _parse_address,
)
WHOLE_TEXT = Field(Text(), squash)

# Extractors for the published parameters, keyed by the label as it appears on the page.
EXTRACTORS = {
    "Экспертный рейтинг": Extractor("expert", _EXPERT_RATING),
    "Народный рейтинг": Extractor("people", _VISITOR_RATING),
    "Застройщик": Extractor("builder", _BUILDER),
    "Адрес": Extractor("address", _ADDRESS),
    "Метро": Extractor("metro", Field(First('a[target="_blank"]', Text()), squash)),
    "Статус продаж": Extractor("sales_status", WHOLE_TEXT),
    "Квартиры": Extractor("apartments", Field(First("span.spl", Text()), squash)),
    "Этажей": Extractor("floors", WHOLE_TEXT),
    "Высота потолков": Extractor("ceiling_height", WHOLE_TEXT),
    "Тип проекта": Extractor("project_type", WHOLE_TEXT),
    "Парковка": Extractor("parking", WHOLE_TEXT),
}

_DEADLINE_SPANS = First(
    'div[class="card-info deadline"]',
    First("div.title", Every("span", Text(), first=3)),
)
COMPLEX_FIELDS = {
    "deadline": Field(First(_PARAMETERS_SELECTOR, _DEADLINE_SPANS), _parse_deadline),
    "description": Field(
        First('div[class="card-info description"]', Every("p", Text())),
        lambda paragraphs: squash(array_join(paragraphs, " ")),
    ),
    "reason": first_missing_block(no_parameters=_PARAMETERS_SELECTOR),
}


def apply_extractors(
    pages: DataFrame, extractors: Mapping[str, Extractor], **page_fields: Field
) -> DataFrame:
    """Replace ``html`` with a column per extractor and page field, plus the matched ``labels``."""
    labels_by_capture = defaultdict(list)
    for label, extractor in extractors.items():
        labels_by_capture[extractor.field.capture].append(label)
    temp_columns = {
        capture: f"slot_{index}" for index, capture in enumerate(labels_by_capture)
    }
    parameter_fields = {
        temp_columns[capture]: _parameters_field(capture, labels)
        for capture, labels in labels_by_capture.items()
    }

    def get_captured_value(label: str, capture: Capture) -> Column:
        pairs = col(temp_columns[capture])
        return get(pairs, array_position(pairs["label"], label).cast("int") - 1)[
            "value"
        ]

    columns = {
        column: field.decode(get_captured_value(label, field.capture))
        for label, (column, field) in extractors.items()
    }
    columns["labels"] = concat(*[col(name)["label"] for name in parameter_fields])
    extracted = extract_fields(pages, parameter_fields | page_fields)
    with session_settings(pages.sparkSession, {"spark.sql.ansi.enabled": "false"}):
        return extracted.withColumns(columns).drop(*parameter_fields)


def _parameters_field(capture: Capture, labels: Sequence[str] = ()) -> Field:
    return Field(
        First(_PARAMETERS_SELECTOR, Labelled("div.name", "div.value", capture, labels))
    )


def extract_complexes(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with all complex fields, setting ``reason`` if it is not a complex page."""
    return apply_extractors(pages, EXTRACTORS, **COMPLEX_FIELDS).drop("labels")


def count_extraction_outcomes(
    fetches: DataFrame, extractors: Mapping[str, Extractor]
) -> DataFrame:
    """Count extracted, failed and missing values per crawl and label in the latest fetches."""

    def extract_outcomes(pages: DataFrame) -> DataFrame:
        has_label = [array_contains("labels", label) for label in extractors]
        has_value = [isnotnull(extractor.column) for extractor in extractors.values()]
        extracted = apply_extractors(pages, extractors, reason=COMPLEX_FIELDS["reason"])
        outcomes = array(*map(when, has_label, has_value)).alias("filled")
        return extracted.select(*pages.drop("html").columns, "reason", outcomes)

    outcome_by_label = map_from_arrays(lit(list(extractors)), "filled")
    return (
        extract_latest_fetches(fetches, DETAIL_KEYS, extract_outcomes)
        .where("reason IS NULL")
        .select(*CRAWL_KEYS, explode(outcome_by_label).alias("label", "filled"))
        .groupBy(*CRAWL_KEYS, "label")
        .agg(
            expr("count_if(filled) AS extracted"),
            expr("count_if(NOT filled) AS failed"),
            expr("count_if(filled IS NULL) AS missing"),
        )
    )


def _read_complex_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir, "complex_pages")


def _extract_columns(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    extractors = {
        label: extractor
        for label, extractor in EXTRACTORS.items()
        if extractor.column in columns
    }
    pages = _read_complex_pages(spark, data_dir).select("fetch_id", "html")
    return apply_extractors(pages, extractors).select("fetch_id", *columns)


def _explode_map(df: DataFrame, map_column: str) -> DataFrame:
    return df.select("fetch_id", explode_outer(map_column)).where("key IS NOT NULL")


def extractor_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing fields and silent extraction failures per crawl to detect layout changes."""
    return count_extraction_outcomes(_read_complex_pages(spark, data_dir), EXTRACTORS)


def complex_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all labelled parameters per complex page fetch, including those with no extractor."""
    pages = extract_fetch_fields(
        _read_complex_pages(spark, data_dir), parameters=_parameters_field(Text())
    )
    return pages.select("fetch_id", inline("parameters")).withColumn(
        "value", squash("value")
    )


def expert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the expert grade per topic from each fetched complex page."""
    grades = _explode_map(_extract_columns(spark, data_dir, "expert"), "expert")
    return grades.toDF("fetch_id", "topic", "grade")


def criterion_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract visitor star scores for location, project and risks per complex page fetch."""
    pages = _read_complex_pages(spark, data_dir).select("fetch_id", "html")
    ratings = apply_extractors(
        pages, {"Народный рейтинг": Extractor("criteria", CRITERIA)}
    )
    return _explode_map(ratings, "criteria").selectExpr(
        "fetch_id", "key AS criterion", "value.score", "value.max AS max_score"
    )


def overall_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the overall visitor star score and vote text from each fetched complex page."""
    return _extract_columns(spark, data_dir, "people").selectExpr(
        "fetch_id", "people.votes", "people.score", "people.max AS max_score"
    )


def builder_and_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the builder name and rating, address and GPS text from each fetched complex page."""
    return _extract_columns(spark, data_dir, "builder", "address").selectExpr(
        "fetch_id",
        "builder.name AS builder_name",
        "builder.rating AS builder_rating",
        "address.*",
    )


def complex_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the plain-text parameters from each fetched complex page."""
    columns = "metro apartments sales_status floors ceiling_height project_type parking".split()
    return _extract_columns(spark, data_dir, *columns)


def completion_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the completion heading, status and building count from each fetched complex page."""
    return (
        extract_fetch_fields(
            _read_complex_pages(spark, data_dir), deadline=COMPLEX_FIELDS["deadline"]
        )
        .select("fetch_id", explode_outer("deadline").alias("heading", "state"))
        .select("fetch_id", "heading", "state.*")
    )


def complex_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the description paragraphs from each fetched complex page as a single string."""
    return extract_fetch_fields(
        _read_complex_pages(spark, data_dir), description=COMPLEX_FIELDS["description"]
    )
