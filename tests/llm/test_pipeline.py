"""Tests for pipeline stages and operator handling of empty input and pass-through columns."""

from collections import Counter

import pytest

import corpus_pipeline
from brickyard.llm import queries
from brickyard.llm.decontamination import find_contamination
from brickyard.llm.licences import find_licences
from brickyard.llm.line_chunks import remove_repeated_lines
from brickyard.llm.quality import judge_quality
from brickyard.llm.secret_scan import find_secrets
from brickyard.llm.substrings import remove_repeated_passages
from brickyard.llm.suffixes import remove_repeated_bytes
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    SHARED_TEXT,
    mutate_text,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
)

ITEM_TEXT = generate_text("item", 20)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    make_docs_df(spark, [(1, ITEM_TEXT)]).toDF("item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_stages_select_expected_rows_without_modifying_them(spark, folder):
    rows = [(*row, None) for row in EDGE_CASE_ROWS if row[0] != 12]
    rows += [
        (30, mutate_text(SHARED_TEXT, 1, 1), "a"),
        (31, f"{generate_text(31, 50)} {ITEM_TEXT}", "a"),
    ]
    rows += [(100 + i, generate_text(i, 40), "abb"[i % 3]) for i in range(32, 122)]
    docs, id_counts = with_conflicting_columns(make_docs_df(spark, rows, "source")), {}
    columns = docs.columns
    input_rows = set(docs.collect())
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        id_counts[name] = Counter(row.doc_id for row in docs.collect())
        assert name == "tokens" or (
            docs.columns == columns and set(docs.collect()) <= input_rows
        )

    assert set(Counter(row[0] for row in rows) - id_counts["quality"]) == {
        1,
        2,
        3,
        4,
        5,
        9,
        10,
        11,
        None,
    }
    assert id_counts["quality"] - id_counts["near_dedup"] == Counter(
        [6, 7, 7, 8, 30, 2**63 - 1]
    )
    assert id_counts["near_dedup"] - id_counts["decontamination"] == Counter([31])
    assert id_counts["mixing"].keys() <= id_counts["decontamination"].keys()
    assert set(id_counts["mixing"].values()) == {1, 2}
    assert id_counts["mixing"].total() == pytest.approx(
        1.5 * id_counts["decontamination"].total(), rel=0.1
    )
    assert id_counts["tokens"] == id_counts["mixing"]


def test_pipeline_handles_empty_corpus(spark, folder):
    make_docs_df(spark, [], "source").write.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert (
        result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result.isEmpty()
    )
    assert queries.source_mix(spark, folder).isEmpty()


def test_python_tasks_handle_invalid_utf8(spark, folder):
    # Deliberately prepend 0xFF to make the text invalid UTF-8.
    docs = make_docs_df(spark, [(1, SHARED_TEXT), (2, f"{SHARED_TEXT} more")])
    docs = docs.selectExpr("doc_id", "concat(string(X'FF'), text) AS text")
    assert find_secrets(docs).count() == 2
    deduplicated = corpus_pipeline.deduplicate(spark, docs, folder)
    assert [
        row.doc_id
        for row in corpus_pipeline.encode(spark, deduplicated, folder).collect()
    ] == [1]


def decontaminate(docs):
    return find_contamination(
        docs,
        make_docs_df(docs.sparkSession, [(1, SHARED_TEXT)]).toDF("item_id", "text"),
    )


@pytest.mark.parametrize(
    "operator, replaced",
    [
        (find_secrets, set(CONFLICTING_COLUMNS)),
        (find_licences, {"licences"}),
        (remove_repeated_passages, {"removed"}),
        (remove_repeated_bytes, {"removed"}),
        (remove_repeated_lines, {"removed"}),
        (judge_quality, {"kept", "failed_rule"}),
        (decontaminate, {"n_matches"}),
    ],
)
def test_operators_handle_pass_through_columns_and_empty_input(
    spark, operator, replaced
):
    result = operator(
        with_conflicting_columns(
            make_docs_df(spark, [(1, SHARED_TEXT), (2, SHARED_TEXT), (3, "")])
        )
    )
    rows = result.collect()
    assert len(rows) == 3 and len(set(result.columns)) == len(result.columns)
    for row in rows:
        assert {
            name for name in CONFLICTING_COLUMNS if row.asDict().get(name) != "own"
        } == replaced
    empty_result = operator(with_conflicting_columns(make_docs_df(spark, [])))
    assert empty_result.dtypes == result.dtypes and not empty_result.collect()
