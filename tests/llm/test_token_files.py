"""Tests for tokenization and token ID round trips through bit/byte planes and token files."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import reverse
from tokenizers import Tokenizer

from brickyard.llm import token_files
from brickyard.llm.tokenizing import Encoder, encodes_word_by_word
from tests.llm.corpora import EDGE_CASE_ROWS, make_docs_df, tokenizer_file

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    *"a Z th 's 'S ' . , ! ^ 7 é É Σ İ ß Ё я 😀 < | > <|endoftext|> <|ENDOFTEXT|>".split(),
    *" \t\n\x0b\x00\x01\x1c\x85\xa0̸́ ",
]


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    tokenizer_json = Path(tokenizer_file(WORD_LEVEL)).read_text("utf-8")
    assert encodes_word_by_word(tokenizer_json)
    encoder = Encoder(tokenizer_json, word_by_word=True)
    assert encoder.plain.applies
    return encoder


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(WORD_LEVEL))


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    ids, end_offsets = encoder.encode(pa.array(["skipped", *texts]).slice(1))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        text_ids.tolist() for text_ids in np.split(ids, end_offsets[:-1])
    ] == expected


def test_word_cache_handles_hash_collisions_and_shared_prefixes(
    encoder, tokenizer, monkeypatch
):
    monkeypatch.setattr("brickyard.llm.tokenizing._SLOT_BITS", 1)
    for word in [
        f"{'a' * size}{suffix}"
        for size in range(6, 18)
        for suffix in ("", "b", "b", "\0")
    ]:
        assert (
            encoder.encode(pa.array([word]))[0].tolist() == tokenizer.encode(word).ids
        )


def test_word_cache_resets_when_full(encoder, tokenizer, monkeypatch):
    monkeypatch.setattr("brickyard.llm.tokenizing._MAX_KNOWN_BYTES", 1)
    for text in ("one two", "two three"):
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
        )
    assert encoder.known.size() < 100


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1), min_size=1), st.sampled_from([1, 8]))
def test_split_and_merge_planes_round_trip(ids, plane_bits):
    planes = token_files.split_planes(np.array(ids, "<u4"), plane_bits)
    assert len(planes) == -(-max(ids).bit_length() // plane_bits)
    assert token_files.merge_planes(planes, plane_bits, len(ids)).tolist() == ids


@pytest.mark.parametrize("name, plane_bits", [(WORD_LEVEL, 8), (BYTE_LEVEL, 1)])
def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, name, plane_bits):
    rows = [row for row in EDGE_CASE_ROWS if row != (None, None)]
    output_dir = str(tmp_path / "tokens")
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    docs_df = make_docs_df(spark, rows)
    token_files.write_token_files(
        docs_df, output_dir, tokenizer_file(name), 70_000, 999, plane_bits
    )

    expected, stream = [], []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 70_000]
        expected.append((doc_id, len(stream), len(ids), np.array(ids, "<u4").tobytes()))
        stream += ids
    stored_df = token_files.read_token_documents(spark, output_dir).orderBy("start")
    assert [tuple(row) for row in stored_df.collect()] == expected

    index = sorted(token_files.read_token_index(spark, output_dir).collect())
    assert [entry.start for entry in index[1:]] == [
        prev.start + prev.n_ids for prev in index[:-1]
    ]
    assert sum(entry.n_ids != 999 for entry in index) <= len(
        {entry.shard for entry in index}
    )
    for start, stop in (
        (5, 9000),
        (len(stream) - 3, len(stream) + 9),
        (10**9, 10**9 + 1),
    ):
        ids = token_files.read_token_range(spark, output_dir, start, stop)
        assert ids.tolist() == stream[start:stop]


def test_read_rejects_corrupt_chunk_and_write_rejects_existing_path(spark, tmp_path):
    def write_tokens():
        docs_df = make_docs_df(spark, [(1, "some words")])
        token_files.write_token_files(
            docs_df, f"{tmp_path}/good", tokenizer_file(WORD_LEVEL), 1
        )

    write_tokens()
    with pytest.raises(Exception, match="already exists"):
        write_tokens()
    # Reverse the planes to simulate a corrupt file.
    chunks_df, index_df = (
        spark.read.parquet(f"{tmp_path}/good/{name}") for name in ("chunks", "index")
    )
    chunks_df.withColumn("planes", reverse("planes")).write.parquet(
        f"{tmp_path}/bad/chunks"
    )
    index_df.write.parquet(f"{tmp_path}/bad/index")
    with pytest.raises(ValueError, match="damaged"):
        token_files.read_token_range(spark, f"{tmp_path}/bad", 0, 2)
