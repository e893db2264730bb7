"""Tests for adding custom extractors for residential complex pages."""

import pytest

from brickyard.extract.complexes import (
    EXTRACTORS,
    WHOLE_TEXT,
    Extractor,
    apply_extractors,
    count_extraction_outcomes,
)
from brickyard.functions.text import parse_int
from brickyard.operators.elements import Field, First, Text
from tests.builders import complex_html, fetch, make_df
from tests.support import assert_same_rows

CUSTOM_EXTRACTORS = {
    "Класс": Extractor("house_class", WHOLE_TEXT),
    "Лифтов": Extractor("lifts", Field(First("b", Text()), parse_int)),
}


@pytest.fixture
def fetches(spark):
    page_params = [
        {"Класс": " эконом\n", "Лифтов": "<b>4</b>", "Этажей": "9"},
        {"Класс": "бизнес", "Лифтов": "<b>много</b>", "Этажей": "5"},
        {"Класс ": "padded label"},
    ]
    rows = [
        fetch(f"/{n}", complex_html(params)) for n, params in enumerate(page_params)
    ]
    return make_df(spark, "complex_pages", rows)


def test_failing_extractor_nulls_only_its_own_field(fetches):
    extracted_df = apply_extractors(fetches, EXTRACTORS | CUSTOM_EXTRACTORS)
    assert_same_rows(
        extracted_df.select("house_class", "lifts", "floors"),
        [("эконом", 4, "9"), ("бизнес", None, "5"), (None, None, None)],
    )


def test_invalid_cast_does_not_fail_job(spark, fetches):
    cast_extractors = {
        "Лифтов": Extractor("lifts", Field(Text(), lambda text: text.cast("int")))
    }
    assert_same_rows(
        apply_extractors(fetches, cast_extractors).select("lifts"),
        [(4,), (None,), (None,)],
    )
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"


def test_counts_outcomes_for_custom_extractors(fetches):
    outcomes_df = count_extraction_outcomes(fetches, CUSTOM_EXTRACTORS).drop(
        "site", "snapshot_date"
    )
    assert_same_rows(outcomes_df, [("Класс", 2, 0, 1), ("Лифтов", 1, 1, 1)])
