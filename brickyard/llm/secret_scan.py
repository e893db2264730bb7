"""Detect keys, tokens and passwords, using a trigram index to skip most regex evaluations."""

import re
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    inline,
    lit,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from brickyard.llm.arrays import to_python_strings, split_text_batches
from brickyard.llm.corpus import text_or_empty, with_document_results
from brickyard.llm.trigrams import (
    MATCH_ALL,
    Query,
    build_index,
    matching_places,
    trigram_query,
)


class SecretRule(NamedTuple):
    """A Python regex (``re.ASCII``) whose ``group`` must match at least ``min_length`` chars."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to credential-like names, cloud access keys, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus other publicly documented credential formats.
RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"\bAIza[\w-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bauthorization: *(?:bearer|basic) +[\w.~+/=-]{16,}"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s:/@]{3,}@"),
)

_SECRET_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
_FINDINGS_SCHEMA = pa.schema({"doc_id": pa.int64(), "secrets": pa.list_(_SECRET_TYPE)})


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return each row's ``doc_id`` and detected ``secrets`` (``kind``, ``start`` and ``end``).

    Each rule runs only on the candidates returned by its trigram query; rules with no required
    trigrams run on every text. Matches are leftmost and non-overlapping per rule. Offsets are in
    code points, and secrets are sorted by start, then by rule. Null and empty texts have no
    secrets. Every row is scanned and returned, including rows with null or duplicate ids.
    """
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    queries = dict(enumerate(trigram_query(rule.pattern) for rule in rules))
    indexed = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    if indexed:
        texts = with_document_results(texts, _find_candidates(texts, indexed))
    else:
        texts = texts.withColumn("rules", lit(None).cast("array<int>"))
    verify = partial(
        _verify_candidates,
        rules=rules,
        unindexed=sorted(queries.keys() - indexed.keys()),
    )
    return texts.mapInArrow(verify, from_arrow_schema(_FINDINGS_SCHEMA))


def _find_candidates(texts: DataFrame, queries: dict[int, Query]) -> DataFrame:
    """Return each candidate ``document`` with the ids of the ``rules`` whose queries match it."""
    index = build_index(
        texts, set().union(*(query.trigrams() for query in queries.values()))
    )
    query_results = [
        struct(
            lit(rule_id).alias("rule"),
            transform(matching_places(query), lambda i: col("documents")[i]).alias(
                "found"
            ),
        )
        for rule_id, query in queries.items()
    ]
    return (
        index.select(inline(array(*query_results)))
        .select("rule", explode("found").alias("document"))
        .groupBy("document")
        .agg(collect_set("rule").alias("rules"))
    )


def _verify_candidates(batches, rules: Sequence[SecretRule], unindexed: list[int]):
    patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]

    def scan_text(text: str, rule_ids: list[int] | None) -> list[tuple]:
        matches = [
            (match.start(), rule_id, match.end())
            for rule_id in unindexed + (rule_ids or [])
            for match in patterns[rule_id].finditer(text)
            if len(match[rules[rule_id].group] or "") >= rules[rule_id].min_length
        ]
        return [
            (rules[rule_id].kind, start, end) for start, rule_id, end in sorted(matches)
        ]

    for batch in split_text_batches(batches, 4 << 20):
        findings = list(
            map(scan_text, to_python_strings(batch["text"]), batch["rules"].to_pylist())
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "secrets": findings}, schema=_FINDINGS_SCHEMA
        )
