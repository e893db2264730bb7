"""Queries that run each operator on a data directory's ``documents``, with one row per document."""

import os
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    split,
    transform,
    when,
)

from brickyard.llm import mixing, quality, token_files
from brickyard.llm.corpus import (
    count_words,
    read_benchmark,
    read_corpus,
    text_or_empty,
    split_words,
)
from brickyard.llm.decontamination import find_contamination
from brickyard.llm.licences import find_licences
from brickyard.llm.line_chunks import remove_repeated_lines
from brickyard.llm.near_duplicates import near_duplicate_groups
from brickyard.llm.secret_scan import BASE_RULES, find_secrets
from brickyard.llm.substrings import remove_repeated_passages
from brickyard.llm.suffixes import remove_repeated_bytes
from brickyard.workspace import new_temp_path

TOKENIZER_NAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_MAX_REPEATS = 2

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def token_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read them back and summarise each document."""
    return store_tokens(read_corpus(spark, data_dir))


def store_tokens(
    docs: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` as token files; return each row's offset, length and token id checksum."""
    spark = docs.sparkSession
    output = output or new_temp_path(spark, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    token_files.write_token_files(docs, output, tokenizer_path, EOS_TOKEN_ID)
    token_docs = token_files.read_token_documents(spark, output)
    return token_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of secrets matching the base rules, plus all secret spans."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    return find_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def licence_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences each document matches, either by full text or by a licence notice."""
    return find_licences(_read_texts(spark, data_dir)).select(
        "doc_id",
        size("licences").cast("long").alias("n_licences"),
        array_join("licences", ",").alias("licences"),
        "whole_text_licence",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return near_duplicate_groups(read_corpus(spark, data_dir)).drop("document")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in passages seen in earlier documents, and hash the rest."""
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir))
    deduplicated = deduplicated.withColumn("kept", split_words(col("kept_text")))
    n_kept = size("kept").cast("long")
    n_words = when(size("removed") > 0, count_words(text_or_empty())).otherwise(n_kept)
    return deduplicated.withColumn("n_words", n_words).select(
        "doc_id",
        "n_words",
        (col("n_words") - n_kept).alias("n_removed"),
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes that duplicate earlier content, and hash the rest."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    return remove_repeated_bytes(_read_texts(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines in duplicate chunks, and return the remaining text."""
    n_removed = aggregate(
        "removed", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return remove_repeated_lines(_read_texts(spark, data_dir)).select(
        "doc_id",
        size(split(text_or_empty(), "\n")).cast("long").alias("n_lines"),
        n_removed.cast("long").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        "kept_text",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to the mix, with its source's size and target."""
    sizes = mixing.measure_documents(read_corpus(spark, data_dir))
    weights = mixing.cycle_weights(sizes, MIX_WEIGHTS)
    plan = mixing.plan_mix(sizes, weights, [MIX_BUDGET], MIX_MAX_REPEATS)
    return mixing.count_copies(sizes, plan).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, with flags for failing a base rule and passing all."""
    results = quality.judge_quality(
        _read_texts(spark, data_dir), measures=QUALITY_METRICS
    )
    precomputed = {name: col(name) for name in QUALITY_METRICS}
    metrics = quality.TextMetrics(
        text_or_empty(), split_words(text_or_empty()), precomputed
    )
    base_failed = reduce(or_, [rule.rejects(metrics) for rule in quality.BASE_RULES])
    return results.select(
        "doc_id", *QUALITY_METRICS, base_failed.alias("base_failed"), "kept"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching window count and benchmark item ids."""
    results = find_contamination(
        _read_texts(spark, data_dir), read_benchmark(spark, data_dir)
    )
    item_ids = array_join(col("item_ids").cast("array<string>"), ",")
    return results.select(
        "doc_id", "contaminated", "n_matches", item_ids.alias("item_ids")
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir).select("doc_id", "text")
