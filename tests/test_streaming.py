"""Streaming tests. Each query is stopped and restarted from its checkpoint between inputs."""

import datetime
import json

import pyarrow.parquet as pq
import pytest

from brickyard import cli
from brickyard.records.complexes import COMPLEX_COLUMNS
from brickyard.sources.tables import read_stream
from brickyard.streaming import alerts, lag, monitors
from tests.builders import (
    ROOT,
    SITE,
    batch_file,
    day,
    fetch,
    make_df,
    append_stream_file,
    links_html,
    listing,
    timestamp_at,
    offer,
)
from tests.by_hand import streams
from tests.support import assert_same_rows, load_tables, sample_folder


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Return a helper that appends rows to the source tables and runs a streaming job.

    With ``crash=True``, it then deletes the last commit and restarts to replay that micro-batch.
    """

    def run(job, crash=False, **tables):
        for name, rows in tables.items():
            append_stream_file(tmp_path, name, rows)
        input_streams = [read_stream(spark, str(tmp_path), name) for name in tables]
        query = job(*input_streams, output)
        query.awaitTermination()
        if crash:
            batch_id = query.lastProgress.batchId
            for name in (f"{batch_id}", f".{batch_id}.crc"):
                (tmp_path / "out/checkpoint/commits" / name).unlink(missing_ok=True)
            job(*input_streams, output).awaitTermination()

    return run


def batch(page: int, *names: str, at: float = 0) -> dict:
    content = json.dumps([{"Наименование комплекса": name} for name in names])
    return batch_file("complexes", f"page_{page}.json", content, at)


def test_links_join_fetches_regardless_of_arrival_order(spark, deliver, output):
    sites = make_df(spark, "sites", [{"site": SITE, "root": ROOT}])

    def start_query(listings, details, output):
        return lag.watch_fetch_lag(listings, details, sites, output)

    early_fetches = [
        fetch("/1", "x", at) for at in (499.999999, 500, 1100, 1100.000001)
    ]
    deliver(
        start_query,
        listing_pages=[listing("flats", 1, links_html("/2"))],
        flat_pages=early_fetches,
    )
    links = [
        listing("flats", page, links_html("/1", "/1"), at=500) for page in (0, None)
    ]
    deliver(
        start_query,
        crash=True,
        listing_pages=links,
        flat_pages=[fetch("/2", "", 7), fetch("/2", None, 8)],
    )
    assert_same_rows(
        lag.fetch_lags(spark, output).select("pos", "lag_micros"),
        [(0, 0), (1, 0), (0, 600_000_000), (1, 600_000_000), (0, 7_000_000)],
    )


def test_fetch_health_counts_late_rows_in_any_time_zone(
    spark, deliver, output, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})

    def start_query(listings, details, output):
        return monitors.watch_fetch_health([listings, details], output)

    year_seconds = datetime.timedelta(366).total_seconds()
    deliver(
        start_query,
        listing_pages=[],
        flat_pages=[fetch("/1", "я", 1), fetch("/1", "", year_seconds + 600)],
    )
    deliver(
        start_query,
        crash=True,
        listing_pages=[listing("flats", 0, "a")],
        flat_pages=[fetch("/1", None, 599)],
    )
    assert_same_rows(
        monitors.fetch_health(spark, output),
        [
            (SITE, timestamp_at(0), 3, 1, 1, 3),
            (SITE, timestamp_at(year_seconds + 600), 1, 0, 0, 0),
        ],
    )


def test_rewritten_batch_replaces_page_record_count(spark, deliver, output):
    non_batch_file = batch_file("other", "run.lock", "[]", snapshot_date=day(2))
    deliver(
        monitors.watch_batch_progress,
        batch_files=[batch(1, "a", "b", at=2), batch(5, at=1), non_batch_file],
    )
    later_files = [
        batch(1, "c", at=3),
        batch(5, "older"),
        batch_file("complexes", "9", None, at=9),
    ]
    deliver(monitors.watch_batch_progress, crash=True, batch_files=later_files)
    assert_same_rows(
        monitors.batch_progress(spark, output),
        [
            ("complexes", SITE, day(1), 5, 1, 2, 1, 5, timestamp_at(3)),
            ("other", SITE, day(2), 1, 1, 0, 0, None, None),
        ],
    )


def test_price_state_persists_across_restarts_without_duplicate_alerts(
    spark, deliver, output
):
    def make_offers(*daily_prices):
        return [offer("/1", day_num, price) for day_num, price in daily_prices]

    deliver(alerts.watch_prices, flat_records=make_offers((1, 5), (2, 9), (3, None)))
    deliver(
        alerts.watch_prices,
        crash=True,
        flat_records=make_offers((4, 9), (5, 5), (6, 4)),
    )
    assert_same_rows(
        alerts.price_alerts(spark, output).drop("site", "url"),
        [
            (day(2), day(1), 5, 9, False),
            (day(5), day(4), 9, 5, False),
            (day(6), day(5), 5, 4, True),
        ],
    )


@pytest.mark.parametrize(
    "name, result, expected",
    [
        ("prices", alerts.price_alerts, streams.price_alerts),
        ("health", monitors.fetch_health, streams.fetch_health),
        ("progress", monitors.batch_progress, streams.batch_progress),
        ("lag", lag.fetch_lags, streams.fetch_lags),
    ],
)
def test_stream_over_full_sample_matches_python_reference(
    spark, output, name, result, expected
):
    folder = sample_folder("sf0.01")
    assert cli.main(["--data", folder, "watch", name, "--output", output]) == 0
    assert_same_rows(result(spark, output), expected(load_tables(folder)))


def get_row_counts_by_file(folder) -> dict:
    return {
        path: pq.read_metadata(path).num_rows for path in folder.rglob("part-*.parquet")
    }


@pytest.mark.parametrize(
    "job, table, row",
    [
        (alerts.watch_prices, "flat_records", lambda n, at: offer(f"/{n}", at, at)),
        (
            lambda fetches, output: monitors.watch_fetch_health([fetches], output),
            "flat_pages",
            lambda n, at: fetch(f"/{n}", "", at),
        ),
    ],
)
def test_single_row_update_avoids_write_amplification(
    deliver, tmp_path, job, table, row
):
    deliver(job, **{table: [row(n, 1) for n in range(3000)]})
    counts_before = get_row_counts_by_file(tmp_path / "out")
    deliver(job, **{table: [row(7, 2)]})
    counts_after = get_row_counts_by_file(tmp_path / "out")
    assert counts_before.keys() <= counts_after.keys()
    assert 1 <= sum(counts_after.values()) - sum(counts_before.values()) <= 2


def test_running_query_reads_source_table_created_after_start(spark, tmp_path, output):
    files = read_stream(spark, str(tmp_path), "batch_files")
    query = monitors.watch_batch_progress(files, output, interval="200 milliseconds")
    try:
        for page in (1, 2):
            append_stream_file(tmp_path, "batch_files", [batch(page, "a")])
            query.processAllAvailable()
            assert monitors.batch_progress(spark, output).first().pages == page
    finally:
        query.stop()
