"""Tests for secret scanning and licence detection. All credentials in this file are fake."""

import random
import re

from pyspark.sql.functions import array_join, col, transform

from brickyard.llm.licence_texts import FULL_TEXTS, HEADERS
from brickyard.llm.licences import find_licences
from brickyard.llm.secret_scan import BASE_RULES, RULES, SecretRule, find_secrets
from brickyard.llm.trigrams import (
    MATCH_ALL,
    build_index,
    matching_places,
    trigram_query,
)
from tests.llm import by_hand
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, make_docs_df
from tests.support import assert_same_rows


def collect_secrets(docs, *rules) -> list[tuple]:
    rows = find_secrets(docs, *rules).collect()
    return sorted(((row.doc_id, [*map(tuple, row.secrets)]) for row in rows), key=repr)


def test_only_rules_without_required_trigrams_need_full_scan():
    assert [
        rule.kind for rule in RULES if trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert trigram_query("AKIA[A-Z0-9]+").trigrams() == {b"aki", b"kia"}
    assert trigram_query("abc|.*") == trigram_query("(?:abc)?d") == MATCH_ALL


def test_trigram_queries_have_no_false_negatives(spark):
    rng = random.Random(4)
    atoms = r"a b c ab bc abc Ca я . [ab] [^a] [a-c] \b \w (?=a) (?i:aB) (ab|c) (a|bca|)".split()
    quantifiers = ["", "", "", "", "", "?", "*", "+", "{2}", "{1,3}?", "{0}"]
    patterns = {
        "".join(
            f"(?:{rng.choice(atoms)}){rng.choice(quantifiers)}"
            for _ in range(rng.randint(2, 4))
        )
        for _ in range(150)
    }
    queries = {
        regex: query
        for regex in patterns
        if (query := trigram_query(regex)) != MATCH_ALL
    }
    texts = [
        "".join(rng.choices("aabbccBC я", k=rng.randrange(40))) for _ in range(400)
    ]
    doc_ids = col("documents.doc_id")
    candidate_cols = [
        transform(matching_places(query), lambda i: doc_ids[i])
        for query in queries.values()
    ]
    segments = (
        build_index(make_docs_df(spark, enumerate(texts)))
        .select(*candidate_cols)
        .collect()
    )

    pruned_count = 0
    for pattern, *segment_candidates in zip(queries, *segments, strict=True):
        candidates = set().union(*segment_candidates)
        assert {
            i for i, text in enumerate(texts) if re.search(pattern, text, re.A)
        } <= candidates
        pruned_count += len(texts) - len(candidates)
    assert len(queries) > 30 and pruned_count > len(queries) * len(texts) / 2


def test_base_secret_rules_match_full_scan_on_edge_cases(spark):
    key, digits = "AKIA" + "Q7" * 8, "0f" * 12
    texts = [
        f'😀 PassWord\' = "{digits}" {key}{key} {key[:-1]} {digits[1:]}',
        "token: token: abcdefgh apikey=12345 API_KEY :123456 ſecret=123456 toKen=123456",
        f"{LONG_TEXT} secret={key}",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *[(30, text) for text in texts],
        (None, texts[0]),
        (30, texts[0]),
    ]
    expected = sorted(
        ((doc_id, by_hand.find_base_secrets(text)) for doc_id, text in rows), key=repr
    )
    assert collect_secrets(make_docs_df(spark, rows), BASE_RULES) == expected


def test_extended_and_custom_rules_detect_secrets(spark):
    samples = {
        "private_key": "-----BEGIN TEST PRIVATE KEY-----",
        "github_token": "ghp_" + "X" * 36,
        "slack_token": "xoxb-" + "X" * 12,
        "stripe_key": "sk_live_" + "X" * 16,
        "google_key": "AIza" + "X" * 35,
        "web_token": ".".join(["eyJ" + "X" * 9] * 3),
        "bearer": "Authorization: Bearer " + "X" * 16,
        "url_password": "://someone:XXXX@",
    }
    docs = make_docs_df(
        spark, [(i, f"a {text} b") for i, text in enumerate(samples.values())]
    )
    assert collect_secrets(docs) == [
        (i, [(kind, 2, 2 + len(text))])
        for i, (kind, text) in enumerate(samples.items())
    ]
    unindexed_matches = collect_secrets(
        docs.where("doc_id = 7"), [SecretRule("at", "@")]
    )
    assert unindexed_matches == [(7, [("at", 17, 18)])]


def test_licence_detection_ignores_formatting(spark):
    mit = FULL_TEXTS["MIT"]
    bsd = FULL_TEXTS["BSD-3-Clause"]
    mit_variant = (
        mit.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace('"', "”")
    )
    bulleted = re.sub(r"(?m)^\d\. ", "  * ", bsd).replace("HOLDER", "OWNER")
    commented = "".join(f" * {line}\r\n" for line in HEADERS["Apache-2.0"].split("\n"))
    cases = [
        (
            f"The MIT Licence\n\nCopyright (c) 2031 A. Nobody\n\n{mit_variant.upper()}",
            "MIT",
            "MIT",
        ),
        (
            f"© Nobody\nAll rights reserved.\n\n{bulleted}",
            "BSD-3-Clause,LicenseRef-All-Rights-Reserved",
            "BSD-3-Clause",
        ),
        (" ".join(FULL_TEXTS["BSD-2-Clause"].split()), "BSD-2-Clause", "BSD-2-Clause"),
        (
            f"/* Copyright 2031 Nobody\r\n *\r\n{commented} *\r\n */ int x;",
            "Apache-2.0",
            None,
        ),
        (f"{LONG_TEXT}\n# SPDX-License-Identifier: GPL-2.0\nmore", "GPL-2.0", None),
        (mit.replace("free of charge", "for a fee"), "", None),
        ("This is not released under the MIT License.", "", None),
        ("Copyright 2031 Nobody", "", None),
    ]
    rows = [*EDGE_CASE_ROWS, *[(None, text) for text, *_ in cases * 2]]
    result = find_licences(make_docs_df(spark, rows))
    assert_same_rows(
        result.select("text", array_join("licences", ","), "whole_text_licence"),
        [*[(text, "", None) for _, text in EDGE_CASE_ROWS], *cases * 2],
    )


def test_custom_licence_texts_allow_duplicate_empty_and_null_values(spark):
    licence_rows = [("B", "Do as you like"), ("A", "do, as you like!")]
    licence_rows += [("C", "..."), (None, "x"), ("D", None)]
    custom_licences = spark.createDataFrame(licence_rows, "licence string, text string")
    result = find_licences(
        make_docs_df(spark, [(1, "DO AS YOU LIKE"), (2, ""), (3, "x")]), custom_licences
    )
    assert_same_rows(
        result.drop("text"), [(1, ["A", "B"], "A"), (2, [], None), (3, [], None)]
    )
