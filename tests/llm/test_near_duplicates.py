"""Tests for the Hamming distance join and near-duplicate grouping."""

from itertools import combinations

import numpy as np
import pytest

from brickyard.llm import hamming
from brickyard.llm.hamming import HammingIndex
from brickyard.llm.near_duplicates import near_duplicate_groups
from tests.llm import by_hand
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    mutate_text,
    make_docs_df,
    generate_text,
)
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "index, load",
    [
        (HammingIndex(3, 4, 1, 16), 0.001),
        (HammingIndex(2, 7, 2, 1), 0.2),
        (HammingIndex(4, 3, 0), 0.1),
    ],
)
def test_every_pair_within_the_radius_is_found_exactly_once(spark, index, load):
    symbols = np.random.default_rng(5).integers(
        0, 2, (120, index.symbols), index.symbol_type
    )
    rows = [
        (bytes([i]), signature.tobytes(), load) for i, signature in enumerate(symbols)
    ]
    signatures = spark.createDataFrame(
        rows, "node binary, signature binary, load double"
    )
    members = hamming.assign_buckets(signatures, index, hot_rows=12)
    members = members.selectExpr("*", "node AS component")
    tiles = (
        hamming.build_block_tiles(members)
        if load < 1 / 120
        else hamming.build_cross_component_tiles(members)
    )

    tile_rows = hamming.find_pairs_within_radius(tiles, signatures, index).collect()
    nodes = {(row.tile, row.seat): row.node[0] for row in tile_rows}
    actual = [
        sorted((row.node[0], nodes[row.tile, pos]))
        for row in tile_rows
        for pos in row.partners
    ]
    pairs = combinations(range(len(symbols)), 2)
    expected = [
        [a, b] for a, b in pairs if (symbols[a] != symbols[b]).sum() <= index.radius
    ]
    assert expected and sorted(actual) == expected


def test_groups_match_brute_force_on_edge_cases(spark):
    base_words = generate_text("edge", 44).split()
    rows = [
        *EDGE_CASE_ROWS,
        (20, mutate_text(LONG_TEXT, 1, 200)),
        (21, " ".join(base_words)),
        (22, " ".join(base_words[:34])),
        (23, " ".join(base_words[11:])),
        (24, "Émile a b c d"),
        (25, "émile A B C D"),
        (21, "another text under a used id"),
    ]
    expected = by_hand.near_duplicate_groups(rows)
    assert {(22, 30, 21, False), (23, 29, 23, True), (25, 1, 25, True)} <= set(expected)
    assert_same_rows(
        near_duplicate_groups(make_docs_df(spark, rows)).drop("document"), expected
    )


def test_groups_stay_connected_with_skewed_buckets_and_long_chains(spark):
    base_text = generate_text("crowd", 150)
    chain_words = generate_text("river", 700).split()
    texts = [mutate_text(base_text, i, 1 + i % 6) for i in range(150)] + [
        base_text
    ] * 50
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 600, 10)]
    rows = [(i * 37 % len(texts), text) for i, text in enumerate(texts)]
    groups = near_duplicate_groups(
        make_docs_df(spark, rows), block_texts=8, hot_rows=20
    )
    assert_same_rows(groups.drop("document"), by_hand.near_duplicate_groups(rows))
