"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest

from brickyard.analytics import complexes, history
from brickyard.extract.flats import flat_description
from brickyard.plans.audit import rejected_pages
from brickyard.plans.jobs import JOBS, join_details, parse_listing_pages
from brickyard.plans.requests import requested_runs
from brickyard.plans.resume import flats_resume_run
from brickyard.plans.sites import whole_site_runs
from brickyard.records import flats, legacy, typed
from brickyard.sources.archive import current_pages
from brickyard.sources.batches import (
    get_latest_batches,
    get_completed_pages,
    parse_batches,
)
from brickyard.sources.tables import read_sites, read_table
from tests.support import final_plan, sample_folder


@pytest.fixture(scope="module")
def small() -> str:
    return sample_folder("sf0.001")


def get_shuffle_input_columns(df, capsys) -> list[str]:
    """Return the input columns of each shuffle in the plan."""
    df.explain("formatted")
    return re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)


@pytest.mark.parametrize("name", JOBS)
def test_pages_are_parsed_once_and_html_is_never_shuffled(spark, small, name, capsys):
    job = JOBS[name]
    pages = parse_listing_pages(
        job, read_table(spark, small, "listing_pages"), read_sites(spark, small)
    )
    entries = join_details(
        pages, read_table(spark, small, job.detail_table), job.extract_details
    )
    shuffles = get_shuffle_input_columns(entries, capsys)
    assert shuffles and not any("html#" in columns for columns in shuffles)
    assert final_plan(entries).count("MapInArrow") == 2


def test_table_with_enough_splits_is_parsed_without_shuffle(
    spark, small, monkeypatch, capsys
):
    assert get_shuffle_input_columns(flat_description(spark, small), capsys)
    monkeypatch.setattr("brickyard.sources.tables._SMALLEST_SPLIT_BYTES", 1000)
    assert not get_shuffle_input_columns(flat_description(spark, small), capsys)


def test_batch_objects_are_parsed_once_and_pruned_when_unused(spark, small, configure):
    configure({"spark.sql.debug.maxToStringFields": "1000"})
    parsed = parse_batches(read_table(spark, small, "batch_files"))
    parse_expr = "from_json(ArrayType(VariantType"
    assert final_plan(get_latest_batches(parsed)).count(parse_expr) == 1
    assert parse_expr not in final_plan(get_completed_pages(parsed))


@pytest.mark.parametrize(
    "job",
    [flats_resume_run, requested_runs, whole_site_runs, rejected_pages, current_pages],
)
def test_end_to_end_jobs_shuffle_only_prefiltered_html(
    spark, small, job, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("brickyard.sources.tables._SMALLEST_SPLIT_BYTES", 1)
    captured_dfs, df_class = [], type(spark.range(0))
    write = df_class.write.fget
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "write", property(lambda df: captured_dfs.append(df) or write(df))
    )
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: captured_dfs.append(df) or checkpoint(df)
    )
    job(spark, small)

    def find_html_shuffles(node):
        if node.nodeName() == "Exchange" and "html#" in node.output().toString():
            yield node.toString()
        for index in range(node.children().size()):
            yield from find_html_shuffles(node.children().apply(index))

    plans = [df._jdf.queryExecution().executedPlan() for df in captured_dfs]
    aqe_plans = [
        plan.initialPlan() for plan in plans if plan.nodeName() == "AdaptiveSparkPlan"
    ]
    shuffles = [shuffle for plan in aqe_plans for shuffle in find_html_shuffles(plan)]
    assert aqe_plans and all("filter_word" in shuffle for shuffle in shuffles)
    assert len(shuffles) == (job in (rejected_pages, current_pages))


@pytest.mark.parametrize(
    "job",
    [
        flats.clean_flat_records,
        legacy.flat_history_union,
        history.flat_price_history,
        complexes.flats_with_complex,
        complexes.nearby_complexes,
    ],
)
def test_record_jobs_avoid_python_udfs_and_use_equi_joins(spark, small, job):
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", final_plan(job(spark, small))
    )


def test_absorption_prunes_unused_facts_and_does_not_bin_small_complexes(
    spark, small, monkeypatch
):
    captured_dfs, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: captured_dfs.append(df) or checkpoint(df)
    )
    captured_dfs.append(complexes.complex_absorption(spark, small))
    plans = "".join(map(final_plan, captured_dfs))
    assert "complex_url" in plans and not re.search(r"min_by\(facts#|band#", plans)


def test_offers_scan_prunes_description_and_house_columns(spark, small):
    (scanned_columns,) = re.findall(
        r"FileScan parquet \[(.*?)\]", final_plan(typed.flat_offers(spark, small))
    )
    assert "main#" in scanned_columns and not re.search(
        "description|house", scanned_columns
    )
