"""Expected sink contents for each streaming job after it has processed all input rows."""

import re
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

from tests.by_hand import batches, pages
from tests.by_hand.dom import join_with_pipes


def _group_by(rows, key_func) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key_func(row)].append(row)
    return groups


def current_complexes(data):
    for page_key, file in batches.get_latest_batches(data, "complexes").items():
        for pos, record in enumerate(batches.objects(file.content)):
            values = list(batches.complex_values(record))
            yield *page_key, pos, file.file_id, *[values[i] for i in (0, 1, 11, 5)]


def newest_flats(data):
    valid_fetches = [
        fetch
        for fetch in data.flat_pages
        if not pages.flat_rejection_reason(fetch.html)
    ]
    for key, fetch in pages.get_latest_fetches(valid_fetches, "site", "url").items():
        texts = [
            join_with_pipes(pages.main_attributes(fetch.html).get(label))
            for label in ("Адрес", "Цена")
        ]
        yield *key, fetch.fetch_id, fetch.fetched_at, *texts


def fetch_lags(data):
    successful = [fetch for fetch in data.flat_pages if fetch.html is not None]
    details_by_key = _group_by(
        successful, lambda fetch: (fetch.site, fetch.snapshot_date, fetch.url)
    )
    listings = {fetch.fetch_id: fetch for fetch in data.listing_pages}
    for fetch_id, pos, _, url in pages.flat_links(data):
        listing = listings[fetch_id]
        for detail in details_by_key[listing.site, listing.snapshot_date, url]:
            lag_micros = (detail.fetched_at - listing.fetched_at) // timedelta(
                microseconds=1
            )
            if listing.page_num is not None and 0 <= lag_micros <= 600_000_000:
                yield fetch_id, pos, detail.fetch_id, url, lag_micros


def fetch_health(data):
    def get_window_key(fetch):
        ts = fetch.fetched_at
        return fetch.site, ts.replace(
            minute=ts.minute // 10 * 10, second=0, microsecond=0
        )

    fetches = data.listing_pages + data.flat_pages + data.complex_pages
    for key, group in _group_by(fetches, get_window_key).items():
        responses = [fetch.html.encode() for fetch in group if fetch.html is not None]
        refetch_count = len(group) - len({fetch.url for fetch in group})
        yield *key, len(group), len(group) - len(responses), refetch_count, sum(
            map(len, responses)
        )


def batch_progress(data):
    sorted_files = sorted(
        data.batch_files, key=lambda file: (file.written_at, file.file_id)
    )
    for crawl_key, files in _group_by(
        sorted_files, lambda f: (f.job, f.site, f.snapshot_date)
    ).items():
        parsed = [
            (batches.page_number(f.file_name), batches.objects(f.content), f)
            for f in files
        ]
        valid_batches = [batch for batch in parsed if None not in batch]
        latest_by_page = {
            page: (len(records), file.written_at)
            for page, records, file in valid_batches
        }
        record_counts, write_times = (
            [stats[i] for stats in latest_by_page.values()] for i in (0, 1)
        )
        counts = (
            len(files),
            len(files) - len(valid_batches),
            len(latest_by_page),
            sum(record_counts),
        )
        yield *crawl_key, *counts, max(latest_by_page, default=None), max(
            write_times, default=None
        )


def price_alerts(data):
    records_desc = sorted(data.flat_records, key=lambda row: (-row.page_num, -row.pos))
    for flat_key, rows in _group_by(
        records_desc, lambda row: (row.site, row.url)
    ).items():
        prices = {}
        for day, row in sorted({row.snapshot_date: row for row in rows}.items()):
            texts = [
                text for text in (row.main or {}).get("Цена") or [] if text is not None
            ]
            price_match = re.match(
                "([0-9]{1,12})руб", re.sub("[ \xa0]", "", "".join(texts[:1]))
            )
            if price_match and int(price_match[1]):
                prices[day] = int(price_match[1])
        for prev_day, day in pairwise(prices):
            if prices[prev_day] != prices[day]:
                prior_min = min(
                    price for price_day, price in prices.items() if price_day < day
                )
                yield *flat_key, day, prev_day, prices[prev_day], prices[day], prices[
                    day
                ] < prior_min
