"""Expected rows of the jobs that process crawls end to end, from listing pages to detail pages."""

import re
from collections import Counter, defaultdict
from itertools import count

from tests.by_hand import batches, pages
from tests.by_hand.dom import parse

LISTING_PATHS = {
    "flats": "/new-flats/?page=",
    "complexes": "/buildings/?Building_page=",
}


def _latest_listings(data, job):
    fetches = [fetch for fetch in data.listing_pages if fetch.job == job]
    return pages.get_latest_fetches(fetches, "site", "snapshot_date", "page_num")


def _numbered_listings(data, job):
    listings = _latest_listings(data, job).items()
    return {
        key: f for key, f in listings if f.page_num is not None and f.site in data.roots
    }


def _detail_fetches(data, job):
    return data.flat_pages if job == "flats" else data.complex_pages


def _latest_details(data, job):
    return pages.get_latest_fetches(
        _detail_fetches(data, job), "site", "snapshot_date", "url"
    )


def _hrefs(fetch):
    if fetch.job == "flats":
        return pages.hrefs(fetch.html)
    return [card[2] for card in pages.parse_cards(fetch.html)]


def _is_within_page_range(fetch):
    last_page = pages.parse_last_page(fetch.html)
    return fetch.job == "flats" or (
        last_page is not None and fetch.page_num <= last_page
    )


def _detail_key(data, fetch, href):
    return (
        fetch.site,
        fetch.snapshot_date,
        None if href is None else data.roots[fetch.site] + href,
    )


def flats_table(data):
    details = _latest_details(data, "flats")
    for page_key, listing in _numbered_listings(data, "flats").items():
        for pos, href in enumerate(pages.hrefs(listing.html)):
            flat = details.get(_detail_key(data, listing, href))
            if flat and not pages.flat_rejection_reason(flat.html):
                main = pages.main_attributes(flat.html)
                description = pages.description(flat.html)
                yield *page_key, pos, flat.url, *batches.clean_flat_values(
                    main, description
                )


def complexes_table(data):
    details = _latest_details(data, "complexes")
    for page_key, listing in _numbered_listings(data, "complexes").items():
        for pos, *card in pages.parse_cards(listing.html):
            fetch = details.get(_detail_key(data, listing, card[1]))
            if (
                _is_within_page_range(listing)
                and fetch
                and pages.parameters_block(fetch.html)
            ):
                heading, status, _ = pages.deadline(fetch.html)
                yield (
                    *page_key,
                    pos,
                    fetch.url,
                    *card,
                    (pages.parse_grades(fetch.html) or {}).get("экология"),
                    pages.overall(fetch.html)[1],
                    _location_score(fetch.html),
                    *pages.builder(fetch.html),
                    *pages.address(fetch.html),
                    pages.text_fields(fetch.html)[2],
                    status if heading == "Срок сдачи" else None,
                    pages.about_complex(fetch.html),
                )


def _location_score(html):
    if pages.overall(html)[0] is not None:
        return pages.criteria(html).get("Место", [None])[0]
    return None


def _expected_table(data, job):
    return list(flats_table(data) if job == "flats" else complexes_table(data))


def _resumed_rows(data, job, batch_rows, column_indices):
    for row in batch_rows:
        if row[0] in data.roots:
            yield *row[:4], "kept", *[row[4 + n] for n in column_indices]
    completed_pages = batches.get_latest_batches(data, job)
    positions = defaultdict(count)
    for row in _expected_table(data, job):
        if row[:3] not in completed_pages:
            yield *row[:3], next(positions[row[:3]]), "new", *[
                row[5 + n] for n in column_indices
            ]


def flats_resume_run(data):
    return _resumed_rows(data, "flats", batches.flats_publish_batches(data), (0, 5, 6))


def complexes_resume_run(data):
    return _resumed_rows(
        data, "complexes", batches.complexes_publish_batches(data), (0, 1, 7, 11, 5)
    )


def _request_outcomes(data):
    """Yield each run request with its outcome, newest first."""
    seen_crawls = set()
    requests = sorted(data.run_requests, key=lambda r: (r.requested_at, r.request_id))
    for request in reversed(requests):
        crawl_key = request.job, request.site, request.snapshot_date
        if request.job not in LISTING_PATHS:
            yield request, "bad_job"
        elif request.site not in data.roots:
            yield request, "unknown_site"
        elif not re.fullmatch("[-+]?[0-9]{1,18}", (request.page_limit or "").strip()):
            yield request, "bad_limit"
        elif not re.fullmatch("[A-Za-z0-9_]+", request.table_suffix or ""):
            yield request, "bad_suffix"
        else:
            yield request, "superseded" if crawl_key in seen_crawls else "run"
            seen_crawls.add(crawl_key)


def _is_within_page_limit(request, page_num):
    return int(request.page_limit.strip()) <= 0 or page_num <= int(
        request.page_limit.strip()
    )


def requested_runs(data):
    tables = {job: _expected_table(data, job) for job in LISTING_PATHS}
    for request, outcome in _request_outcomes(data):
        table_name = record_count = None
        if outcome == "run":
            rows = [
                row
                for row in tables[request.job]
                if row[:2] == (request.site, request.snapshot_date)
            ]
            table_name = f"{request.job}_{request.table_suffix}"
            record_count = sum(_is_within_page_limit(request, row[2]) for row in rows)
        yield request.request_id, outcome, table_name, record_count


def _planned_pages(data):
    """Return the page range of each crawl whose last page is known."""
    planned = {}
    for (site, day, page_num), fetch in _latest_listings(data, "flats").items():
        if page_num is None and pages.total(fetch.html) is not None:
            planned["flats", site, day] = range(pages.total(fetch.html) // 60 + 2)
    for (site, day, _), fetch in _latest_listings(data, "complexes").items():
        page_nums = range(1, (pages.parse_last_page(fetch.html) or 0) + 1)
        crawl_key = "complexes", site, day
        planned[crawl_key] = max(page_nums, planned.get(crawl_key, ()), key=len)
    return planned


def listing_frontier(data):
    planned = _planned_pages(data)
    for request, outcome in _request_outcomes(data):
        crawl_key = request.job, request.site, request.snapshot_date
        for n in planned.get(crawl_key, ()) if outcome == "run" else ():
            if _is_within_page_limit(request, n):
                url = f"{data.roots[request.site]}{LISTING_PATHS[request.job]}{n}"
                yield *crawl_key, n, request.request_id, url


def whole_site_runs(data):
    planned = {row[:4] for row in listing_frontier(data)}
    flats = _resumed_rows(data, "flats", batches.flats_publish_batches(data), (0, 5))
    complexes = _resumed_rows(
        data, "complexes", batches.complexes_publish_batches(data), (9, 0)
    )
    records = {
        "flats": [(*row, None) for row in flats],
        "complexes": [(*row[:-1], None, row[-1]) for row in complexes],
    }
    latest_requests = {}
    for request, outcome in _request_outcomes(data):
        if outcome == "run":
            latest_requests.setdefault(
                f"{request.job}_{request.table_suffix}".lower(), request
            )
    for table_name, request in latest_requests.items():
        for site, day, page_num, pos, origin, *values in records[request.job]:
            is_included = (
                origin == "kept" or (request.job, site, day, page_num) in planned
            )
            if is_included and (site, day) == (request.site, request.snapshot_date):
                yield table_name, page_num, pos, request.request_id, origin, *values


def pending_listing_pages(data):
    completed_pages = {
        job: batches.get_latest_batches(data, job) for job in LISTING_PATHS
    }
    archived_pages = {job: _latest_listings(data, job) for job in LISTING_PATHS}
    for (job, site, day), page_nums in _planned_pages(data).items():
        for n in page_nums:
            if site in data.roots and (site, day, n) not in completed_pages[job]:
                url = f"{data.roots[site]}{LISTING_PATHS[job]}{n}"
                yield job, site, day, n, url, (site, day, n) in archived_pages[job]


def pending_detail_urls(data):
    for job in LISTING_PATHS:
        fetched = _latest_details(data, job)
        referring_pages = defaultdict(list)
        attempts = Counter(
            (f.site, f.snapshot_date, f.url) for f in _detail_fetches(data, job)
        )
        for listing in _numbered_listings(data, job).values():
            for href in _hrefs(listing):
                referring_pages[_detail_key(data, listing, href)].append(
                    listing.page_num
                )
        for detail_key, page_nums in referring_pages.items():
            if detail_key[2] is not None and detail_key not in fetched:
                yield job, *detail_key, len(page_nums), min(page_nums), attempts[
                    detail_key
                ]


def _listings_by_crawl(data, job):
    """Return each crawl's latest listing pages, keyed by page number."""
    crawls = {(f.site, f.snapshot_date): {} for f in data.listing_pages if f.job == job}
    for (site, day, page_num), fetch in _latest_listings(data, job).items():
        crawls[site, day][page_num] = fetch
    return crawls.items()


def complex_walk_stops(data):
    for crawl_key, listings in _listings_by_crawl(data, "complexes"):
        valid_pages = {
            n
            for n, fetch in listings.items()
            if n is not None and _is_within_page_range(fetch)
        }
        stop_page = next(n for n in count(1) if n not in valid_pages)
        reason = "missing"
        if stop_page in listings:
            reason = (
                "no_pager"
                if pages.parse_last_page(listings[stop_page].html) is None
                else "past_end"
            )
        yield *crawl_key, stop_page, reason, sum(n > stop_page for n in valid_pages)


def crawl_completeness(data):
    for crawl_key, listings in _listings_by_crawl(data, "flats"):
        total = pages.total(listings.pop(None).html) if None in listings else None
        links = [
            (h, n)
            for n, f in listings.items()
            for h in pages.hrefs(f.html)
            if h is not None
        ]
        pages_per_href = Counter(href for href, _ in set(links))
        multi_page_count = sum(n > 1 for n in pages_per_href.values())
        coverage = len(pages_per_href) / total if total else None
        yield *crawl_key, total, len(listings), len(links), len(
            pages_per_href
        ), multi_page_count, coverage


def rejected_pages(data):
    def iter_rejections():
        for fetch in _latest_listings(data, "flats").values():
            if fetch.page_num is None and pages.total(fetch.html) is None:
                yield "listing_pages", fetch, "no_count"
        for fetch in _latest_listings(data, "complexes").values():
            if pages.parse_last_page(fetch.html) is None:
                yield "listing_pages", fetch, "no_pager"
        for fetch in _latest_details(data, "flats").values():
            if reason := pages.flat_rejection_reason(fetch.html):
                yield "flat_pages", fetch, reason
        for fetch in _latest_details(data, "complexes").values():
            if not pages.parameters_block(fetch.html):
                yield "complex_pages", fetch, "no_parameters"

    return [
        (table, f.fetch_id, f.site, f.snapshot_date, f.url, reason)
        for table, f, reason in iter_rejections()
    ]


def _link_rejection_reason(data, listing, href, details):
    if listing.site not in data.roots:
        return "unknown_site"
    if not _is_within_page_range(listing):
        return "no_pager" if pages.parse_last_page(listing.html) is None else "past_end"
    if href is None:
        return "no_href"
    if not (fetch := details.get(_detail_key(data, listing, href))):
        return "no_page"
    if listing.job == "flats":
        return pages.flat_rejection_reason(fetch.html)
    return None if pages.parameters_block(fetch.html) else "no_parameters"


def lost_links(data):
    for job in LISTING_PATHS:
        details = _latest_details(data, job)
        for page_key, listing in _latest_listings(data, job).items():
            cards = [(card[0], card[2]) for card in pages.parse_cards(listing.html)]
            for pos, href in enumerate(_hrefs(listing)) if job == "flats" else cards:
                reason = page_key[2] is not None and _link_rejection_reason(
                    data, listing, href, details
                )
                if reason:
                    yield job, *page_key, pos, href, reason


def run_counts(data):
    totals = defaultdict(Counter)
    for job in LISTING_PATHS:
        record_counts = Counter(row[:3] for row in _expected_table(data, job))
        for page_key, listing in _numbered_listings(data, job).items():
            for depth, level in enumerate(("job", "site", "crawl", "page")):
                key = level, job, *page_key[:depth], *[None] * (3 - depth)
                totals[key].update(
                    pages=1, links=len(_hrefs(listing)), records=record_counts[page_key]
                )
    return [
        (*key, sums["pages"], sums["links"], sums["records"])
        for key, sums in totals.items()
    ]


def flat_link_depth(data):
    flats = {
        key: f
        for key, f in _latest_details(data, "flats").items()
        if f.site in data.roots
    }
    linked_keys = {
        _detail_key(data, f, href)
        for f in _numbered_listings(data, "flats").values()
        for href in _hrefs(f)
    }
    depths = {}
    for depth in count():
        frontier = (linked_keys & flats.keys()) - depths.keys()
        if not frontier:
            return [(*key, depths.get(key)) for key in flats]
        depths |= dict.fromkeys(frontier, depth)
        linked_keys = {
            _detail_key(data, flats[key], anchor.attributes.get("href"))
            for key in frontier
            for block in parse(flats[key].html).every("div", "similar")
            for anchor in block.every("a")
        }
