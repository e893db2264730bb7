"""Tests for deduplication of passages, byte strings and line chunks."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from brickyard.llm import pieces
from brickyard.llm.arrays import counts_to_offsets
from brickyard.llm.line_chunks import split_line_chunks, remove_repeated_lines
from brickyard.llm.minimisers import Windows, find_common_ngrams, minimiser_runs
from brickyard.llm.substrings import remove_repeated_passages
from brickyard.llm.suffixes import (
    longest_previous_factors,
    previous_smaller,
    remove_repeated_bytes,
)
from tests.llm import by_hand
from tests.llm.corpora import EDGE_CASE_ROWS, SHARED_TEXT, make_docs_df, generate_text


def make_overlapping_rows(alphabet) -> list[tuple]:
    """Generate heavily overlapping texts from a small alphabet, including exact duplicates."""
    rng = random.Random(3)
    rows = [
        (i, "".join(rng.choices(alphabet, k=rng.randrange(150)))) for i in range(300)
    ]
    rows += rows[:20] + [(1000 + i, rows[7][1]) for i in range(150)]
    rng.shuffle(rows)
    return rows


def compute_minimiser_runs(
    texts: list[str], windows: Windows, common_ngrams=np.zeros(1, bool)
):
    encoded = [text.encode() for text in texts]
    data = np.frombuffer(b"".join(encoded), np.uint8)
    offsets = counts_to_offsets([*map(len, encoded)])
    return minimiser_runs(windows.symbols(data, offsets), windows, common_ngrams)


@pytest.mark.parametrize(
    "rows, options",
    [
        (EDGE_CASE_ROWS + [(6, "other text " + SHARED_TEXT)], {"window": 50}),
        (
            make_overlapping_rows("ab  \n"),
            {"window": 5, "minimiser": 2, "bucket_bytes": 9000},
        ),
    ],
)
def test_passage_dedup_matches_brute_force(spark, rows, options):
    result = remove_repeated_passages(make_docs_df(spark, rows), **options).collect()
    expected = by_hand.remove_repeated_spans(rows, options["window"])
    assert Counter(
        (row.doc_id, *by_hand.words(row.kept_text)) for row in result
    ) == Counter((doc_id, *kept_words) for doc_id, kept_words in expected)
    assert all(row.kept_text == (row.text or "") for row in result if not row.removed)


@pytest.mark.parametrize(
    "rows, options",
    [
        (EDGE_CASE_ROWS, {"min_bytes": 100}),
        (
            make_overlapping_rows("a\0яю"),
            {"min_bytes": 11, "minimiser": 3, "bucket_bytes": 20_000},
        ),
    ],
)
def test_byte_dedup_matches_brute_force(spark, rows, options):
    result = remove_repeated_bytes(make_docs_df(spark, rows), **options).collect()
    expected = by_hand.kept_bytes(rows, options["min_bytes"])
    assert Counter(
        (row.doc_id, bytes(row.kept_bytes), *row.removed) for row in result
    ) == Counter(
        (doc_id, kept_bytes, *removed) for doc_id, kept_bytes, removed in expected
    )


def test_duplicates_are_merged_across_batches_on_bucket_overflow(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    rows = [(i, "one and the same") for i in range(100)]
    result = remove_repeated_bytes(
        make_docs_df(spark, rows), 16, minimiser=2, bucket_bytes=500
    )
    assert [row.doc_id for row in result.collect() if row.kept_bytes] == [0]


def test_byte_dedup_matches_brute_force_with_many_buckets_per_task(spark, monkeypatch):
    monkeypatch.setattr(pieces, "MAX_TASKS", 2)
    rows = make_overlapping_rows("abc")
    result = remove_repeated_bytes(
        make_docs_df(spark, rows), 11, minimiser=3, bucket_bytes=2000
    )
    assert Counter(
        (row.doc_id, bytes(row.kept_bytes)) for row in result.collect()
    ) == Counter(
        (doc_id, kept_bytes) for doc_id, kept_bytes, _ in by_hand.kept_bytes(rows, 11)
    )


def test_identical_spans_are_distributed_across_partitions(spark):
    docs = make_docs_df(spark, [(i, "one and the same") for i in range(2000)])
    windows = Windows(16, 2, of_words=False)
    empty_spans = (np.empty(0, int),) * 3
    duplicates = pieces.find_duplicate_spans(
        docs, windows, lambda _: empty_spans, True, pieces.BUCKET_BYTES
    )
    partition_sizes = Counter(
        partition for (partition,) in duplicates.select(spark_partition_id()).collect()
    )
    assert partition_sizes.total() > 1990 and max(partition_sizes.values()) < 700


def test_distinct_texts_with_same_id_get_separate_removed_spans(spark):
    rows = [
        (1, SHARED_TEXT),
        (2, f"<{SHARED_TEXT}"),
        (2, f"{generate_text(1, 30)}|{SHARED_TEXT}>"),
    ]
    actual = {
        bytes(row.kept_bytes)
        for row in remove_repeated_bytes(make_docs_df(spark, rows)).collect()
    }
    assert actual == {SHARED_TEXT.encode(), b"<", f"{generate_text(1, 30)}|>".encode()}


def test_shared_boilerplate_does_not_skew_minimisers(spark):
    texts = [
        f"{generate_text(i, 20)} {SHARED_TEXT[:60]} {generate_text(-i - 0.5, 20)}"
        for i in range(400)
    ]
    windows = Windows(100, 24, of_words=False)
    common_ngrams = find_common_ngrams(
        make_docs_df(spark, enumerate(texts)), windows, documents=50
    )
    assert (
        max(Counter(compute_minimiser_runs(texts, windows).minimiser.tolist()).values())
        > 100
    )
    assert (
        max(
            Counter(
                compute_minimiser_runs(texts, windows, common_ngrams).minimiser.tolist()
            ).values()
        )
        < 80
    )


@settings(database=None, deadline=None)
@given(st.permutations(range(70)))
def test_previous_smaller_matches_linear_scan(values):
    expected = [
        max([-1, *(j for j in range(i) if values[j] < v)]) for i, v in enumerate(values)
    ]
    assert previous_smaller(np.array(values)).tolist() == expected


@settings(database=None, deadline=None)
@given(st.text("a\0b", min_size=12, max_size=80), st.integers(1, 12))
def test_longest_previous_factors_match_brute_force(text, depth):
    positions = range(len(text) - depth + 1)
    expected = [
        max(
            (n for n in range(depth + 1) if text.find(text[pos : pos + n]) < pos),
            default=0,
        )
        for pos in positions
    ]
    data = np.frombuffer(text.encode(), np.uint8)
    assert (
        longest_previous_factors(data, np.array(positions), depth).tolist() == expected
    )


def test_line_chunks_reconstruct_text_and_later_duplicates_are_removed(spark):
    block = generate_text("block", 900)
    rows = EDGE_CASE_ROWS + [
        (20 + i, f"{generate_text(i, 9 * i + 9)}\n{block}\nend {i}") for i in range(5)
    ]
    docs = make_docs_df(spark, rows)
    chunks = sorted(set(split_line_chunks(docs.where("doc_id IS NOT NULL")).collect()))
    seen, chunks_by_id, retained_by_id = set(), {}, {}
    for chunk in chunks:
        chunks_by_id.setdefault(chunk.document.doc_id, []).append(chunk.content)
        is_eligible = chunk.worded_lines > 1 and len(chunk.content.encode()) >= 32
        if not (is_eligible and chunk.content in seen):
            retained_by_id.setdefault(chunk.document.doc_id, []).append(chunk.content)
        seen.add(chunk.content)

    result = remove_repeated_lines(docs).collect()
    assert len(result) == len(rows)
    for row in result:
        if row.doc_id is None:
            assert row.kept_text == (row.text or "")
            continue
        assert "\n".join(chunks_by_id[row.doc_id]) == (row.text or "")
        assert len(chunks_by_id[row.doc_id]) == 1 or all(
            "\n" in content for content in chunks_by_id[row.doc_id]
        )
        assert row.kept_text == "\n".join(retained_by_id.get(row.doc_id, []))
    output_texts = {row.doc_id: row.kept_text for row in result}
    assert (output_texts[6], output_texts[7]) == (
        SHARED_TEXT,
        "",
    ) and block in output_texts[20]
    # Regardless of the duplicate block's offset, only lines near its boundaries remain.
    assert all(
        len(set(output_texts[i].split("\n")) & set(block.split("\n"))) < 15
        for i in range(21, 25)
    )


def test_chunk_hash_collisions_are_resolved_by_content(spark, monkeypatch):
    monkeypatch.setattr(
        "pyspark.sql.functions.xxhash64", lambda *_: lit(0).cast("long")
    )
    rows = [
        (1, generate_text(1, 18)),
        (2, generate_text(2, 18)),
        (3, generate_text(1, 18)),
    ]
    result = remove_repeated_lines(make_docs_df(spark, rows)).collect()
    assert [row.doc_id for row in result if row.removed] == [3]
