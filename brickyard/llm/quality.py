"""Rule-based quality filtering, with rules ordered to reject the most documents at least cost."""

import time
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from brickyard.functions.maps import bind
from brickyard.llm.corpus import WORD, text_or_empty, split_words
from brickyard.workspace import checkpoint

REPEAT_WINDOW = 5

# Common English insults.
INSULTS = """asshole bastard bitch clown cretin disgusting dumb dumbass fool idiot idiotic
    imbecile jerk loser moron pathetic scum scumbag stupid trash ugly useless worthless""".split()


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD))


def _count_duplicates(items: Column) -> Column:
    return bind(items, lambda arr: size(arr) - size(array_distinct(arr)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text."""

    def build_ngram(start: Column) -> Column:
        return concat_ws(" ", *[words[start + i] for i in range(REPEAT_WINDOW)])

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram, next_ngram = (
                get(sorted_ngrams, i + step)["window"] for step in (-1, 1)
            )
            return (ngram["window"] == prev_ngram) | (ngram["window"] == next_ngram)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_repeats(ngrams: Column) -> Column:
        indexed = transform(
            ngrams,
            lambda ngram, i: struct(
                F.hash(ngram), ngram.alias("window"), i.alias("start")
            ),
        )
        n_covered = bind(
            bind(sort_array(indexed), find_duplicate_starts), count_covered_words
        )
        return when(_count_duplicates(ngrams) > 0, n_covered).otherwise(0)

    ngrams = transform(sequence(lit(0), size(words) - REPEAT_WINDOW), build_ngram)
    return when(size(words) > REPEAT_WINDOW, bind(ngrams, count_repeats)).otherwise(0)


# Metrics available to rules, computed from a text and its words.
METRICS: Mapping[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: size(words),
    "word_chars": lambda text, words: length(concat_ws("", words)),
    "n_symbols": lambda text, words: _count_matches(text, "[#*$%&|<>]"),
    "n_capitals": lambda text, words: _count_matches(text, r"\p{Lu}"),
    "n_letterless": lambda text, words: size(
        F.filter(words, lambda w: ~w.rlike(r"\p{L}"))
    ),
    "n_insults": lambda text, words: _count_matches(
        text, rf"(?i)\b(?:{'|'.join(INSULTS)})s?\b"
    ),
    "n_lines": lambda text, words: size(_non_blank_lines(text)),
    "n_dup_lines": lambda text, words: _count_duplicates(_non_blank_lines(text)),
    "n_repeat_words": lambda text, words: _count_repeated_words(words),
}


class TextMetrics:
    """Rule input that exposes ``text``, ``words`` and each entry of ``METRICS`` as attributes."""

    def __init__(
        self,
        text: Column,
        words: Column,
        precomputed: Mapping[str, Column] | None = None,
    ):
        vars(self).update(precomputed or {}, text=text, words=words)

    def __getattr__(self, name: str) -> Column:
        if name not in METRICS:
            raise AttributeError(name)
        return METRICS[name](self.text, self.words).cast("long")


class Rule(NamedTuple):
    """A named predicate that rejects documents. A null result counts as a pass."""

    name: str
    rejects: Callable[[TextMetrics], Column]


class RuleProfile(NamedTuple):
    rule: Rule
    seconds: float
    rejected: frozenset[int]


BASE_RULES = (
    Rule("too_short", lambda m: m.n_words < 10),
    Rule("repeated_phrases", lambda m: 100 * m.n_repeat_words > 20 * m.n_words),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda m: 10 * m.n_symbols > m.n_words),
    Rule("word_length", lambda m: ~try_divide(m.word_chars, m.n_words).between(2, 12)),
    Rule("few_letters", lambda m: 2 * m.n_letterless > m.n_words),
    Rule("capitals", lambda m: 5 * m.n_capitals > 2 * m.word_chars),
    Rule("repeated_lines", lambda m: 10 * (m.n_dup_lines - 1) > 3 * m.n_lines),
    Rule("abuse", lambda m: 200 * (m.n_insults - 1) > m.n_words),
)


def judge_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    measures: Sequence[str] = (),
    sample_rows: int = 2000,
) -> DataFrame:
    """Add the metrics named in ``measures``, the first ``failed_rule`` and a ``kept`` flag.

    Rules are ordered by profiling about ``sample_rows`` documents. Timing noise can change that
    order, and therefore which failed rule is reported, but never which rows are kept. Each row is
    evaluated independently on its full text, regardless of id. A null or empty text scores 0 on
    every metric and is rejected as too short.
    """
    ordered_rules = order_rules(profile_rules(docs, rules, sample_rows))
    result_columns = inline(array(_evaluate_rules(ordered_rules, measures)))
    results = docs.select(struct("*").alias("row"), result_columns)
    row = reduce(
        lambda acc, name: acc.withField(name, col(name)),
        results.columns[1:],
        results.row,
    )
    results = results.select(row.alias("row")).select("row.*")
    return results.withColumn("kept", col("failed_rule").isNull())


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 2000
) -> DataFrame:
    """Return the rows that ``judge_quality`` keeps, unchanged. Rules short-circuit on failure."""
    ordered_rules = order_rules(profile_rules(docs, rules, sample_rows))
    return docs.where(_evaluate_rules(ordered_rules)["failed_rule"].isNull())


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int
) -> list[RuleProfile]:
    """Run each rule separately on a sample, recording its added runtime and the rows it rejects."""
    texts = docs.select(text_or_empty().alias("text"))
    sample = texts.sample(
        fraction=min(1.0, sample_rows / max(texts.count(), 1)), seed=0
    )
    # A few large partitions measure a rule's cost more accurately than many nearly empty ones.
    sample = checkpoint(
        sample.repartition(4).select(
            monotonically_increasing_id().alias("row"),
            "text",
            split_words(col("text")).alias("words"),
        )
    )

    def time_rule(
        predicate: Callable[[TextMetrics], Column],
    ) -> tuple[float, frozenset[int]]:
        is_rejected = bind(
            col("words"), lambda words: predicate(TextMetrics(col("text"), words))
        )
        query = sample.where(is_rejected).select("row")
        start_time = time.perf_counter()
        rows = query.collect()
        return time.perf_counter() - start_time, frozenset(row_id for (row_id,) in rows)

    baseline = min(time_rule(lambda m: m.n_words < 0)[0] for _ in range(2))
    trials = [(rule, *time_rule(rule.rejects)) for rule in rules]
    return [
        RuleProfile(rule, max(elapsed - baseline, baseline / 20), rows)
        for rule, elapsed, rows in trials
    ]


def order_rules(profiles: Sequence[RuleProfile]) -> list[Rule]:
    """Order rules greedily by additional rows rejected per second, breaking ties by lowest cost."""
    remaining, rejected, ordered_rules = list(profiles), set(), []
    while remaining:
        best = max(
            remaining,
            key=lambda p: (len(p.rejected - rejected) / p.seconds, -p.seconds),
        )
        remaining.remove(best)
        rejected |= best.rejected
        ordered_rules.append(best.rule)
    return ordered_rules


def _evaluate_rules(rules: Sequence[Rule], measures: Sequence[str] = ()) -> Column:
    """Return a struct of ``measures``, each computed once, and the first ``failed_rule``."""

    def apply_rules(words: Column, values: Column) -> Column:
        precomputed = {name: values[i] for i, name in enumerate(measures)}
        metrics = TextMetrics(text_or_empty(), words, precomputed)
        failures = [when(rule.rejects(metrics), rule.name) for rule in rules]
        failed_rule = coalesce(*failures, lit(None).cast("string")).alias("failed_rule")
        return struct(
            *[value.alias(name) for name, value in precomputed.items()], failed_rule
        )

    def evaluate(words: Column) -> Column:
        values = array(
            *[getattr(TextMetrics(text_or_empty(), words), name) for name in measures]
        )
        return bind(values, lambda bound_values: apply_rules(words, bound_values))

    return bind(split_words(text_or_empty()), evaluate)
