"""Tests for HTML element selection. The malformed markup is synthetic test data."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat, lit, repeat

from brickyard.operators.elements import (
    Attribute,
    Count,
    Every,
    First,
    Fragments,
    Labelled,
    Record,
    Text,
    parse_pages,
    select_elements,
)
from tests.by_hand.dom import parse

HTML_FRAGMENTS = [
    *"<div> </div> <DIV> </DIV> <p> </p> <li> </li> <b> </b> </a> <br> </br> <br/> <b/>".split(),
    *["<p/>", "<LI />", '<script src="x"/>', "<style/>"],
    '<div class="x  y">',
    "<div class=x>",
    "<div CLASS='y x' id=k>",
    '<a href="a>b<i>">',
    "<a href=/x/>",
    '<a title="it\'s" href = "&amp;">',
    "<!-- <div> -->",
    "<script>'<div></p>'</script>",
    "<STYLE>a>b{}</STYLE>",
    "<!DOCTYPE html>",
    *["я", " ", "\n", "&nbsp;", "&lt;p&gt;", "1 < 2", " > ", "'", '"'],
]
markup = st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join)


def read(capture, *pages):
    return parse_pages(pa.array(pages, pa.string()), capture).to_pylist()


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(markup, max_size=4))
def test_selection_matches_reference_dom_parser(pages):
    capture = Record(
        divs=Every(
            "div", Record(text=Text(), items=Count("li"), p=First("p", Fragments()))
        ),
        token=Every("div.x", Count("div")),
        whole=Count('div[class="x y"]'),
        by_id=First("div#k", Every("b", Text())),
        links=Every("a", Record(href=Attribute("href"), text=Text())),
    )
    expected = [
        {
            "divs": [
                {
                    "text": div.text,
                    "items": len(div.every("li")),
                    "p": div.first("p").fragments,
                }
                for div in root.every("div")
            ],
            "token": [len(div.every("div")) for div in root.every("div", "x")],
            "whole": len(root.every("div", classes="x y")),
            "by_id": (
                [b.text for b in k.every("b")]
                if (k := root.first("div", id="k"))
                else None
            ),
            "links": [
                {"href": a.attributes["href"], "text": a.text} for a in root.every("a")
            ],
        }
        for root in map(parse, pages)
    ]
    assert read(capture, *pages) == expected


@pytest.mark.parametrize(
    "ending", ["<!-- x", "<script>x", "<b", '<b c="x', "</b", "<!"]
)
def test_truncated_page_does_not_affect_next_page(ending):
    assert read(Every("p", Text()), f"<p>a{ending}", '<p>"b"--></script>') == [
        ["a"],
        ['"b"-->'],
    ]


def test_null_and_empty_pages():
    assert read(Count("p"), None, "", "<p>", None) == [None, 0, 1, None]
    assert read(First("p", Every("a", Fragments())), None) == [None]


def test_invalid_entities_do_not_raise():
    assert read(Text(), "&#" + "9" * 5000 + ";&#xD800;&bogus;") == [
        "\ufffd\ufffd&bogus;"
    ]


def test_deep_nesting_and_unmatched_end_tags_parse_in_linear_time():
    page = "<div>" + "<b>" * 200_000 + "</i>" * 200_000 + "x"
    assert read(First("div", Record(text=Text(), bold=Count("b"))), page) == [
        {"text": "x", "bold": 200_000}
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(markup, max_size=4))
def test_label_value_pairs_follow_dict_semantics(pages):
    results = read(Labelled("p", "div", Text()), *pages)
    for pairs, root in zip(results, map(parse, pages), strict=True):
        labels, values = (
            [element.text for element in root.every(tag)] for tag in ("p", "div")
        )
        expected = dict(zip(labels, enumerate(values), strict=False))
        assert len(pairs) == len(expected)
        assert {
            pair["label"]: (pair["pos"], pair["value"]) for pair in pairs
        } == expected


@pytest.mark.parametrize("label_each, runs", [("", 200_000), ("<b>x</b>", 1)])
def test_nested_values_are_captured_only_for_last_pair_per_label(label_each, runs):
    page = "<b>x</b>" + f"{label_each}<div>y" * 200_000
    ((pair,),) = read(Labelled("b", "div", Fragments()), page)
    assert pair["value"] == ["y"] * runs


def test_first_and_last_limit_captured_nested_matches():
    pages = "<b>x" * 200_000, "<b>y", ""
    assert read(Every("b", Text(), last=2), *pages) == [["xx", "x"], ["y"], []]
    assert read(Every("b", Count("b"), first=2), *pages) == [
        [199_999, 199_998],
        [0],
        [],
    ]


def test_unsupported_selector_raises():
    with pytest.raises(ValueError, match="Unsupported selector"):
        Count("div > p")


def test_long_pages_are_fully_parsed_and_other_columns_pass_through(spark):
    pages_df = spark.range(6, numPartitions=1).withColumn(
        "body", concat(repeat(lit("<p>я</p>"), 100_000), lit("<h1>"), "id")
    )
    result_df = select_elements(
        pages_df, {"n": Count("p"), "end": First("h1", Text())}, html="body"
    )
    assert result_df.collect() == [(n, 100_000, str(n)) for n in range(6)]


def test_invalid_utf8_is_replaced(spark):
    pages_df = spark.range(1).selectExpr("string(X'3C703E61FF3CFF3E62') AS html")
    assert select_elements(pages_df, {"p": First("p", Fragments())}).first().p == [
        "a\ufffd<\ufffd>b"
    ]
