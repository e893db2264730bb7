import datetime
import json
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, parse_json

from brickyard.functions import measures
from brickyard.functions.addresses import building
from brickyard.functions.fragments import cell_fragments, parse_json_fragments, one_line
from brickyard.functions.geo import metres_between
from brickyard.functions.maps import merge_maps, zip_to_map
from brickyard.functions.text import (
    parse_int,
    parse_spaced_int,
    squash,
    strip,
    transliterate,
)
from brickyard.functions.variants import get_path
from brickyard.records.flats import (
    flat_as_json,
    split_deadline,
    split_metro,
    split_price,
)

few_examples = settings(max_examples=8, deadline=None, database=None)


def evaluate(spark, function, rows, *data_types):
    """Apply a column function to each row of arguments."""
    schema = ", ".join(f"c{n} {data_type}" for n, data_type in enumerate(data_types))
    df = spark.createDataFrame(list(rows), schema)
    return [row[0] for row in df.select(function(*map(col, df.columns))).collect()]


@pytest.mark.parametrize(
    "function, cases",
    [
        (squash, {"\ta\n\xa0b ": "a b", "a \n b": "a   b", "": "", None: None}),
        (transliterate, {"Объём щит Юя": "Ob_em_sit_Ua", "ЁЪ-é😀": "E_-é😀"}),
        (
            parse_int,
            {" 14\n": 14, "1 4": None, "-1": None, "٣": None, "1" * 19: None, "": None},
        ),
        (parse_spaced_int, {"12 345": 12345, "\xa012 345\n": 12345, "12\xa0345": None}),
        (
            measures.roubles,
            {
                "5 200\xa0000 руб.\n(1 руб.)": 5200000,
                "от 5 руб.": None,
                "0 руб.": None,
                "5": None,
            },
        ),
        (
            measures.square_metres,
            {"40,5 м²": 40.5, "7.": 7.0, "0,0": None, "9" * 400: None},
        ),
        (
            measures.leading_small_int,
            {"7 из 17": 7, "0999": 999, "1000": None, "х": None},
        ),
        (measures.leading_count, {"1 240 всего": 1240, "1234567890": None, "": None}),
        (measures.integers_in, {"от 9 до 17": [9, 17], "1234567890-2": [2], "": []}),
        (
            measures.quarter_start,
            {
                "2 кв. 2026": datetime.date(2026, 4, 1),
                "2 кв. 2026\n": None,
                "0 кв. 2026": None,
            },
        ),
        (
            measures.position,
            {"-1.5 ,180": (-1.5, 180.0), "90.1, 0": None, "на карте": None},
        ),
        (
            cell_fragments,
            {
                "['a', 'b c']": ["a", "b c"],
                "7": ["7"],
                "": [],
                None: None,
                r"['\q']": ["\\q"],
            },
        ),
        (
            cell_fragments,
            {"['a',]": ["['a',]"], "['a' 'b']": ["['a' 'b']"], "['a\n']": ["a\n"]},
        ),
        (
            building,
            {
                "Город, Южный р-н, Лесная ул., 5": "лесная улица, 5",
                "Лесная улица, д. 5": "лесная улица, 5",
                "ул. Лесная 5": "лесная улица, 5",
                "Лесной пер., 5": "лесной переулок, 5",
                "ЗЕЛЁНЫЙ ПР-Т, дом 7 А, корп. 2": "зеленый проспект, 7а к2",
                "Зеленый проспект, 7 к 2": "зеленый проспект, 7 к2",
                "ул. 8 Марта, 1/3": "8 марта улица, 1/3",
                "у леса": None,
                None: None,
            },
        ),
    ],
)
def test_single_argument_string_functions(spark, function, cases):
    assert evaluate(spark, function, zip(cases), "string") == list(cases.values())


@pytest.mark.parametrize(
    "split, cases",
    [
        (
            split_metro,
            [
                (["A", "5", "x", "y"], ["A", "5", "y"]),
                (["A", None, "5"], ["A", "5", "5"]),
                (["A"], ["A", "", ""]),
                (None, ["", "", ""]),
            ],
        ),
        (
            split_price,
            [
                (["9 \n (3)"], ["9 ", " 3"]),
                (["по запросу"], ["по запросу", "по запросу"]),
                (["9", "(3)"], ["9", "3"]),
                (None, ["", ""]),
            ],
        ),
        (
            split_deadline,
            [
                (["[2020"], ["2020", "", ""]),
                (["2021", "x", "2 раза"], ["", "2021", "2 раза"]),
                ([], ["", "", ""]),
            ],
        ),
    ],
)
def test_splits_fragments_into_fields(spark, split, cases):
    fragments, expected = zip(*cases, strict=True)
    actual = evaluate(
        spark, lambda c: array(*split(c)), zip(fragments), "array<string>"
    )
    assert actual == list(expected)


def test_one_line_removes_only_line_feeds(spark):
    rows = zip([["Green\nPark", "d'Or\r"], [], None])
    assert evaluate(spark, one_line, rows, "array<string>") == [
        "GreenPark, d'Or\r",
        "",
        None,
    ]


def test_strip_matches_python_for_all_unicode_whitespace(spark):
    whitespace = [c for c in map(chr, range(sys.maxunicode)) if c.isspace()] + [
        "\u200b",
        "\ufeff",
    ]
    texts = [
        text for c in whitespace for text in (c, c * 3, f"{c}{c}a{c}b{c}{c}", f"a{c}")
    ]
    texts.append("a" + " " * 500_000 + "b ")
    assert evaluate(spark, strip, zip(texts), "string") == [
        text.strip() for text in texts
    ]


def test_star_score(spark):
    rows = [(4, 1, 5), (4, 2, 5), (0, 4, 5), (0, 0, 0)]
    assert evaluate(spark, measures.star_score, rows, *["int"] * 3) == [
        4.0,
        3.5,
        -0.5,
        0.0,
    ]


def test_distance_handles_antimeridian_and_antipodal_points(spark):
    rows = [
        (0.0, 179.999, 0.0, -179.999),
        (10.0, 0.0, -10.0, 180.0),
        (5.0, 5.0, 5.0, 5.0),
    ]
    assert evaluate(spark, metres_between, rows, *["double"] * 4) == [222, 20015087, 0]


def test_merge_maps_prefers_the_later_map_and_skips_nulls(spark):
    rows = [({"a": 1, "b": 2}, {"b": 3}), ({"a": 1}, None), (None, None)]
    merged = evaluate(spark, merge_maps, rows, *["map<string,int>"] * 2)
    assert merged == [{"a": 1, "b": 3}, {"a": 1}, {}]


@few_examples
@given(
    st.lists(
        st.tuples(st.lists(st.sampled_from("abA")), st.lists(st.text())), min_size=5
    )
)
def test_zip_to_map_matches_python_dict(spark, rows):
    expected = [dict(zip(keys, values, strict=False)) for keys, values in rows]
    assert evaluate(spark, zip_to_map, rows, *["array<string>"] * 2) == expected


@few_examples
@given(st.lists(st.lists(st.text("ab'\"\\\n\t\xa0\x00, [ux0я😀")), min_size=5))
def test_cell_fragments_parses_repr_and_json_lists(spark, lists):
    cells = [*map(repr, lists), *map(json.dumps, lists)]
    assert evaluate(spark, cell_fragments, zip(cells), "string") == lists + lists


@few_examples
@given(st.lists(st.lists(st.text(min_size=1)), min_size=5))
def test_fragments_round_trip_through_json(spark, lists):
    schema = "main map<string,array<string>>, description array<string>, house map<string,string>"
    records_df = spark.createDataFrame(
        [({"a": items}, items, None) for items in lists], schema
    )
    variant_col = parse_json(flat_as_json())
    parsed_cols = [
        parse_json_fragments(get_path(variant_col, key))
        for key in ("main_a", "desc_Описание квартиры")
    ]
    assert records_df.select(*parsed_cols).collect() == [
        (items, items) for items in lists
    ]
