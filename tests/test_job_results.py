"""Check each job that has an exact result against its SQL or Python reference implementation."""

import pytest

from brickyard.analytics import complexes, history, labels, links, market
from brickyard.analytics import sql as analytics_sql
from brickyard.extract import complexes as complex_pages
from brickyard.extract import flats as flat_pages
from brickyard.extract import listings, outline
from brickyard.plans import (
    audit,
    batch_files,
    exports,
    publish,
    requests,
    resume,
    sites,
)
from brickyard.plans import sql as plans_sql
from brickyard.records import flats, legacy, names, typed
from brickyard.records import sql as records_sql
from brickyard.sources import archive, batches
from brickyard.sources import sql as sources_sql
from tests.builders import SITE, complex_, day, flat, write_tables
from tests.by_hand import batches as plain_batches
from tests.by_hand import crawls as plain_crawls
from tests.by_hand import pages as plain_pages
from tests.support import assert_matches_sql, assert_same_rows, load_tables

REFERENCE_SQL = {
    archive.current_pages: sources_sql.CURRENT_PAGES_SQL,
    batches.batch_ledger: sources_sql.BATCH_LEDGER_SQL,
    flats.clean_flat_records: records_sql.CLEAN_FLAT_RECORDS_SQL,
    typed.flat_offers: records_sql.FLAT_OFFERS_SQL,
    typed.complex_facts: records_sql.COMPLEX_FACTS_SQL,
    names.transliterate_names: records_sql.TRANSLITERATED_NAMES_SQL,
    exports.flats_daily_export: plans_sql.FLATS_EXPORT_SQL,
    exports.complexes_daily_export: plans_sql.COMPLEXES_EXPORT_SQL,
    batch_files.write_flat_batches: plans_sql.FLAT_BATCH_FIGURES_SQL,
    batch_files.write_complex_batches: plans_sql.COMPLEX_BATCH_FIGURES_SQL,
    history.flat_snapshot_diff: analytics_sql.FLAT_SNAPSHOT_DIFF_SQL,
    history.flat_price_history: analytics_sql.FLAT_PRICE_HISTORY_SQL,
    history.time_on_market: analytics_sql.TIME_ON_MARKET_SQL,
    history.matched_price_index: analytics_sql.MATCHED_PRICE_INDEX_SQL,
    market.market_price_summary: analytics_sql.MARKET_PRICE_SUMMARY_SQL,
    market.price_outliers: analytics_sql.PRICE_OUTLIERS_SQL,
    market.cheapest_flats_per_station: analytics_sql.CHEAPEST_FLATS_SQL,
    labels.label_drift: analytics_sql.LABEL_DRIFT_SQL,
    links.relisted_flat_groups: analytics_sql.RELISTED_FLAT_GROUPS_SQL,
    complexes.flats_with_complex: analytics_sql.FLATS_WITH_COMPLEX_SQL,
    complexes.complex_absorption: analytics_sql.COMPLEX_ABSORPTION_SQL,
    complexes.complex_change_log: analytics_sql.COMPLEX_CHANGE_LOG_SQL,
    complexes.deadline_slippage: analytics_sql.DEADLINE_SLIPPAGE_SQL,
    complexes.builder_scorecard: analytics_sql.BUILDER_SCORECARD_SQL,
    complexes.nearby_complexes: analytics_sql.NEARBY_COMPLEXES_SQL,
    complexes.complex_neighbourhoods: analytics_sql.COMPLEX_NEIGHBOURHOODS_SQL,
}

REFERENCE_IMPLEMENTATIONS = {
    outline.page_outlines: plain_pages.page_outlines,
    listings.listing_totals: plain_pages.listing_totals,
    listings.pager_last_page: plain_pages.pager_last_page,
    listings.flat_links: plain_pages.flat_links,
    listings.complex_cards: plain_pages.complex_cards,
    flat_pages.flat_main_attrs: plain_pages.flat_main_attrs,
    flat_pages.flat_description: plain_pages.flat_description,
    flat_pages.flat_house_attrs: plain_pages.flat_house_attrs,
    complex_pages.complex_parameters: plain_pages.complex_parameters,
    complex_pages.expert_ratings: plain_pages.expert_ratings,
    complex_pages.criterion_ratings: plain_pages.criterion_ratings,
    complex_pages.overall_rating: plain_pages.overall_rating,
    complex_pages.builder_and_address: plain_pages.builder_and_address,
    complex_pages.complex_text_fields: plain_pages.complex_text_fields,
    complex_pages.completion_deadline: plain_pages.completion_deadline,
    complex_pages.complex_description: plain_pages.complex_description,
    complex_pages.extractor_outcomes: plain_pages.extractor_outcomes,
    publish.flats_publish_batches: plain_batches.flats_publish_batches,
    publish.complexes_publish_batches: plain_batches.complexes_publish_batches,
    batch_files.read_flat_batches: plain_batches.read_flat_batches,
    batch_files.flatten_complex_batches: plain_batches.flatten_complex_batches,
    legacy.csv_cells_to_fragments: plain_batches.csv_cells_to_fragments,
    legacy.flat_history_union: plain_batches.flat_history_union,
    names.published_column_names: plain_batches.published_column_names,
    publish.flats_table: plain_crawls.flats_table,
    publish.complexes_table: plain_crawls.complexes_table,
    resume.flats_resume_run: plain_crawls.flats_resume_run,
    resume.complexes_resume_run: plain_crawls.complexes_resume_run,
    requests.requested_runs: plain_crawls.requested_runs,
    sites.whole_site_runs: plain_crawls.whole_site_runs,
    audit.crawl_completeness: plain_crawls.crawl_completeness,
    audit.rejected_pages: plain_crawls.rejected_pages,
    audit.lost_links: plain_crawls.lost_links,
    audit.run_counts: plain_crawls.run_counts,
    links.flat_link_depth: plain_crawls.flat_link_depth,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_sql_reference(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), REFERENCE_SQL[job], data_dir)


@pytest.mark.parametrize("job", REFERENCE_IMPLEMENTATIONS)
def test_job_matches_python_reference(spark, data_dir, job):
    assert_same_rows(
        job(spark, data_dir), REFERENCE_IMPLEMENTATIONS[job](load_tables(data_dir))
    )


def test_complex_absorption_handles_skew_duplicates_and_nulls(spark, tmp_path):
    def make_offer(url, snapshot_day, complex_name, price, **overrides):
        main_attrs = {
            "Жилой комплекс": [complex_name],
            "Цена": [f"{price} руб."],
            "Площадь": ["10 м²"],
        }
        return flat(url, snapshot_day, main_attrs, **overrides)

    duplicate = make_offer("/a", 1, "ЖК /tiny", 100)
    flat_records = [
        *(make_offer(f"/{n}", 1, "ЖК /huge", 10 * n) for n in range(1, 2001)),
        *(
            duplicate,
            duplicate,
            make_offer("/a", 1, "ЖК /huge", 999),
            make_offer("/b", 1, "ЖК /tiny", 300),
        ),
        *(
            make_offer("/a", 2, None, 100),
            make_offer("/c", 2, "ЖК /tiny", None),
            flat("/d", 2),
        ),
        make_offer("/e", 1, "ЖК /tiny", 500, site=None),
        make_offer("/f", 1, "ЖК /tiny", 500, snapshot_date=None),
    ]
    tiny_complex = complex_("/tiny")
    complex_records = [
        tiny_complex,
        tiny_complex,
        complex_("/huge"),
        complex_("/twin", name="ЖК /tiny"),
    ]
    complex_records += [complex_("/nameless", name=None), complex_("/tiny", site=None)]
    data_dir = write_tables(
        tmp_path, flat_records=flat_records, complex_records=complex_records
    )
    expected = [
        (SITE, day(1), "/huge", 2000, None, None, None, 1000.5),
        (SITE, day(1), "/tiny", 2, None, None, None, 20.0),
        (SITE, day(2), "/huge", 0, 0, 2000, 1.0, None),
        (SITE, day(2), "/tiny", 1, 1, 1, 0.5, None),
    ]
    assert_same_rows(complexes.complex_absorption(spark, data_dir), expected)
