"""Detect licences by matching digests of their normalized text."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    when,
)

from brickyard.functions.maps import bind
from brickyard.llm.corpus import select_keyed_texts, with_document_results
from brickyard.llm.licence_texts import iter_licence_texts
from brickyard.operators.keyed import broadcast_if_small

# A line starting with a copyright statement, optionally after a comment marker. A symbol or year
# must follow the word, so that a wrapped "copyright notice ..." in the licence body is preserved.
_COPYRIGHT_LINE = r"(?:copyright[ \t:]*+(?:\(c\)|©|[0-9]|[<\[]y)|©|\(c\)[ \t]*+[0-9]).*"
_CLAUSE_NUMBER = r"[0-9]{1,2}[.)][ \t]"
_LINE_PREFIX = rf"(?md)^[^\p{{L}}\p{{N}}\n©(]*+(?:{_COPYRIGHT_LINE}|{_CLAUSE_NUMBER})"
_INLINE_CLAUSE_NUMBER = rf"[.:;] {_CLAUSE_NUMBER}"

# Spelling variants that do not change a licence's meaning, mapped to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "https": "http",
    "licenc": "licens",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "organis": "organiz",
    "favour": "favor",
    "programme": "program",
    "whilst": "while",
    "owner": "holder",
}


def find_licences(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Add the sorted ``licences`` found in each text, and ``whole_text_licence`` for a full match.

    ``known`` is a lookup table of ``licence`` and ``text`` variants, and defaults to
    ``build_licence_lookup``. Each paragraph and line is looked up as well as the full text, since
    notices are embedded in other text. Matching is exact after normalization, as one changed word
    makes a different licence. If several licences share a text, all are listed and the first in
    sort order is used for ``whole_text_licence``. Null and empty texts never match. All rows are
    scanned, including those with null or duplicate ids.
    """
    known = build_licence_lookup(docs.sparkSession) if known is None else known
    normalized = known.select(
        "licence", normalize_licence_text(col("text")).alias("wording")
    )
    normalized = normalized.where(
        col("licence").isNotNull() & col("wording").rlike(r"[^\n]")
    )
    digests = normalized.select("licence", _digest("wording")).distinct()

    units = posexplode_outer(
        bind(normalize_licence_text(col("text")), _split_match_units)
    ).alias("place", "unit")
    matches = (
        select_keyed_texts(docs)
        .select("document", units)
        .select("document", "place", _digest("unit"))
        .join(broadcast_if_small(digests), "digest")
        .groupBy("document")
        .agg(
            sort_array(collect_set("licence")).alias("licences"),
            F.min(when(col("place") == 0, col("licence"))).alias("whole_text_licence"),
        )
    )
    return with_document_results(docs, matches).withColumn(
        "licences", coalesce("licences", array())
    )


def build_licence_lookup(spark: SparkSession) -> DataFrame:
    licences, texts = zip(*iter_licence_texts(), strict=True)
    return spark.createDataFrame(pa.table({"licence": licences, "text": texts}))


def normalize_licence_text(text: Column) -> Column:
    """Lowercase the text, keep only letters, digits and line feeds, and normalize spellings.

    Copyright lines and clause numbers are removed.
    """
    text = regexp_replace(
        regexp_replace(lower(text), _LINE_PREFIX, ""), _INLINE_CLAUSE_NUMBER, ""
    )
    text = regexp_replace(replace(text, lit(" ")), r"[^\p{L}\p{N}\n&]+", "")
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    return text


def _split_match_units(text: Column) -> Column:
    """Return an array of the full text, then its paragraphs if it has several, then its lines."""
    paragraphs = when(text.contains("\n\n"), split(text, "\n\n+")).otherwise(array())
    return concat(array(text), paragraphs, split(text, "\n"))


def _digest(text_col: str) -> Column:
    return sha2(replace(text_col, lit("\n")), 256).alias("digest")
