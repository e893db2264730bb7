"""Tests for document selection: quality filtering, decontamination and source mixing."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import avg, col, raise_error, when

from brickyard.llm import mixing, quality
from brickyard.llm.decontamination import find_contamination
from brickyard.llm.quality import Rule, RuleProfile
from tests.llm import by_hand
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    SHARED_TEXT,
    make_docs_df,
    generate_text,
)
from tests.support import assert_same_rows, sample_folder


def test_quality_metrics_match_reference_on_edge_cases(spark):
    rng = random.Random(6)
    alphabet = ["a", "b", "😀", "#", " ", " ", " ", "\n", "\r", "\xa0"]
    rows = EDGE_CASE_ROWS + [
        (99, " ".join(rng.choices(alphabet, k=size))) for size in range(0, 200, 2)
    ]
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    quality_df = quality.judge_quality(
        make_docs_df(spark, rows), quality.BASE_RULES, metrics
    )
    expected = [(doc_id, *by_hand.quality_measures(text)) for doc_id, text in rows]
    assert_same_rows(
        quality_df.select("doc_id", *metrics, "kept"),
        [(*row, row[1] >= 10 and 5 * row[5] <= row[1]) for row in expected],
    )


def test_each_rule_rejects_matching_low_quality_text(spark):
    # The low-quality and abusive texts are synthetic test data.
    words = SHARED_TEXT.split()
    cases = {
        None: SHARED_TEXT,
        "too_short": "just three words",
        "repeated_phrases": " ".join(words + words[:20]),
        "symbols": "# ".join(words),
        "word_length": " ".join(word * 4 for word in words),
        "few_letters": " ".join(map(str, range(100, 200))),
        "capitals": SHARED_TEXT.upper(),
        "repeated_lines": "\nclick\n".join(words),
        "abuse": f"Stupid fool, {SHARED_TEXT} you IDIOTS",
    }
    quality_df = quality.judge_quality(
        make_docs_df(spark, [(1, text) for text in cases.values()])
    )
    assert_same_rows(quality_df.select("failed_rule", "text"), cases.items())


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    def make_profile(name, seconds, rejected):
        return RuleProfile(Rule(name, None), seconds, frozenset(rejected))

    profiles = [
        make_profile("idle and slow", 9, []),
        make_profile("redundant", 1, range(9)),
        make_profile("slow", 20, range(10, 60)),
        make_profile("best", 1, range(10)),
    ]
    names = [rule.name for rule in quality.order_rules(profiles)]
    assert names == ["best", "slow", "redundant", "idle and slow"]


def test_quality_filter_short_circuits_on_first_failed_rule(spark, monkeypatch):
    raising_rule = Rule(
        "trap", lambda t: when(t.n_words < 10, raise_error("reached")).isNotNull()
    )
    rules = [quality.BASE_RULES[0], raising_rule]
    docs_df = make_docs_df(spark, [(1, "short"), (2, SHARED_TEXT), (3, None)])
    (profile,) = quality.profile_rules(docs_df, rules[:1], 10)
    assert profile.seconds > 0 and len(profile.rejected) == 2
    monkeypatch.setattr(
        quality,
        "profile_rules",
        lambda *_: [RuleProfile(raising_rule, 1, set()), profile],
    )
    assert [
        row.doc_id for row in quality.filter_by_quality(docs_df, rules).collect()
    ] == [2]


def test_quality_decisions_match_labels(spark):
    docs_df, labels_df = (
        spark.read.parquet(f"{sample_folder('sf0.01')}/{name}.parquet")
        for name in ("documents", "labels")
    )
    quality_df = quality.judge_quality(docs_df).join(
        labels_df.where("toxic = 0"), "doc_id"
    )
    pass_rates = dict(
        quality_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.95 and pass_rates[0] < 0.05


QUESTION = "Tom walks 5 miles with Ann, then Tom rests for 2 hours. How far did Tom walk in all?"


def test_detects_reworded_questions_with_consistent_template_slots(spark):
    benchmark_items = [
        (7, QUESTION),
        (8, QUESTION),
        (9, "what is the boiling point of pure water"),
        (10, "1 2 3 4 5 6 7 8 9 10"),
        (11, "too short"),
        (12, None),
    ]
    reworded = "Zoë walks 1,250.5 km with Bo; then Zoë rests for nine days: how far did Zoë walk in all"
    cases = {
        f"{LONG_TEXT} {QUESTION}": [7],
        f"{SHARED_TEXT} {reworded} {SHARED_TEXT}": [7],
        QUESTION.upper(): [7],
        QUESTION.lower().replace(" ", "\n"): [7],
        QUESTION.title(): [7],
        "Zoë walks 3 km with Bo, then Bo rests for 9 days. How far did Al": [],
        "Zoë walks 3 km with Bo, then Zoë rests for 9 days. How far did Al": [7],
        "Zoë walks far away with Bo, then Zoë rests for some days. How far did Zoë walk": [],
        "So, what is the boiling point of pure water?": [9],
        "what is the boiling point of pure ethanol": [],
        "What Is The Tallest Tower Of Old Paris": [],
        "count 1 2 3 4 5 6 7 8 9 10": [10],
        "count 11 12 13 14 15 16 17 18 19 20": [],
        "too short": [],
    }
    rows = [
        *EDGE_CASE_ROWS,
        *[(None, text) for text in cases],
        (5, QUESTION),
        (5, QUESTION),
    ]
    benchmark_df = make_docs_df(spark, benchmark_items).toDF("item_id", "text")
    results = find_contamination(make_docs_df(spark, rows), benchmark_df).collect()
    assert len(results) == len(rows)
    for row in results:
        assert row.item_ids == (cases | {QUESTION: [7]}).get(row.text, []), row.text[
            -200:
        ]
        assert row.contaminated == bool(row.item_ids) == bool(row.n_matches)
    assert [row.n_matches for row in results if row.text == QUESTION] == [10, 10]


def test_empty_benchmark_flags_no_contamination(spark):
    benchmark_df = make_docs_df(spark, []).toDF("item_id", "text")
    result_df = find_contamination(make_docs_df(spark, [(1, QUESTION)]), benchmark_df)
    assert_same_rows(result_df.drop("text"), [(1, 0, [], False)])


def test_sampling_thresholds_match_full_sort_and_are_monotonic_in_budget(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "CASE WHEN id % 3 > 0 THEN 'hot' WHEN id > 900 THEN '' END AS source",
    )
    sizes_df = mixing.measure_documents(docs_df, col("doc_id") % 41)
    weights_df = spark.createDataFrame(
        [("hot", 1), ("", 1), (None, 1)], "source string, weight int"
    )
    budgets = [0.2, 0.21, 1.3, 5.0]
    mix_pdf = mixing.count_copies(
        sizes_df, mixing.plan_mix(sizes_df, weights_df, budgets, 2)
    ).toPandas()

    for (_, budget), group in mix_pdf.sort_values("draw").groupby(
        ["source", "budget"], dropna=False
    ):
        target, source_size = group.target.iloc[0], group["size"].sum()
        running_totals = accumulate([*group["size"]] * 2, initial=0)
        min_error = min(abs(total - target) for total in running_totals)
        assert abs((group["size"] * group.copies).sum() - target) == pytest.approx(
            min_error
        )
        assert group.copies.is_monotonic_decreasing and target <= 2 * source_size
    targets = (
        mix_pdf.drop_duplicates(["budget", "source"]).groupby("budget").target.sum()
    )
    total = sum(n % 41 for n in range(30_000))
    assert targets.tolist() == pytest.approx(
        [min(budget, 2) * total for budget in budgets]
    )
    copies = mix_pdf.pivot(index="doc_id", columns="budget", values="copies")
    assert (copies.diff(axis=1).fillna(0) >= 0).all().all()


def test_mix_sources_repeats_and_drops_whole_rows_on_edge_cases(spark):
    rows = [(*row, "odd") for row in EDGE_CASE_ROWS]
    rows += [(50, "", "wordless"), (51, generate_text(1, 9), "unlisted")]
    weights = [
        ("odd", 1.0),
        ("odd", 2.0),
        ("wordless", 1.0),
        ("absent", 1.0),
        ("unlisted", None),
    ]
    weights = spark.createDataFrame(weights, "source string, weight double")
    mixed_df = mixing.mix_sources(
        make_docs_df(spark, rows, "source"), weights, budget=9, max_repeats=2
    )
    assert Counter(map(tuple, mixed_df.collect())) == Counter(rows[:-2] * 2)


def test_weights_are_assigned_round_robin_in_code_point_order_with_nulls_last(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sources = [*sorted(["", "Z", "a", "￿", "😀", *map(str, range(50))]), None]
    docs_df = make_docs_df(spark, [(1, "", source) for source in sources * 2], "source")
    weights_df = mixing.cycle_weights(docs_df, [3, 1, 2])
    assert_same_rows(weights_df, zip(sources, [3.0, 1.0, 2.0] * 20, strict=False))
