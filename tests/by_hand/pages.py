"""Reference parsers for each page type and expected rows for the extraction jobs."""

import re
from collections import Counter

from tests.by_hand.dom import (
    MISSING,
    length_or_none,
    parse,
    join_with_pipes,
    squash,
    strip,
)

PLAIN_LABELS = ("Статус продаж", "Этажей", "Высота потолков", "Тип проекта", "Парковка")


def get_latest_fetches(fetches, *keys):
    """Return the latest fetch with non-null HTML for each combination of key values."""
    ordered = sorted(fetches, key=lambda fetch: (fetch.fetched_at, fetch.fetch_id))
    successful = [fetch for fetch in ordered if fetch.html is not None]
    return {tuple(getattr(fetch, key) for key in keys): fetch for fetch in successful}


def parse_number(text):
    return int(text) if re.fullmatch("[0-9]{1,18}", text) else None


def total(html):
    counts = parse(html).every("span", "count")
    return (
        parse_number(counts[1].text.strip().replace(" ", ""))
        if len(counts) > 1
        else None
    )


def parse_last_page(html):
    items = parse(html).every("div", "page")
    return parse_number(items[-1].text.strip()) if items else None


def hrefs(html):
    return [
        a.attributes.get("href")
        for a in parse(html).every("a", classes="title bind-click")
    ]


def parse_cards(html):
    for pos, card in enumerate(parse(html).every("div", "nwb-list-item")):
        if link := card.first("div", "nwb-list-item__title").first("a"):
            whitelist_flag, blacklist_flag = (
                (
                    flag
                    if card.first(
                        "span", classes=f"badge badge-{colour}-list button spl"
                    )
                    else ""
                )
                for colour, flag in (("white", "W"), ("black", "B"))
            )
            yield pos, strip(link.text), strip(
                link.attributes.get("href")
            ), whitelist_flag, blacklist_flag


def parse_labelled_elements(block, label_class="name", value_class="value"):
    pairs = zip(
        block.every("div", label_class), block.every("div", value_class), strict=False
    )
    return {name.text: element for name, element in pairs}


def main_attributes(html):
    about = parse(html).first("div", id="info-about")
    return {
        label: value.fragments
        for label, value in parse_labelled_elements(about).items()
    }


def description(html):
    return parse(html).first("div", id="bottom-text").fragments


def flat_rejection_reason(html):
    if not parse(html).first("div", id="info-about"):
        return "no_info_about"
    return "no_bottom_text" if description(html) is None else None


def parameters_block(html):
    return parse(html).first("div", id="parameters-block")


def parameter(html, label):
    return parse_labelled_elements(parameters_block(html)).get(label, MISSING)


def stars(block):
    max_stars = len(block.every("div", containing="star "))
    filled_stars = len(block.every("div", "on"))
    return (
        filled_stars
        - 0.5 * (filled_stars + len(block.every("div", "off")) != max_stars),
        max_stars,
    )


def parse_grades(html):
    anchors = parameter(html, "Экспертный рейтинг").every("a")
    popups = [
        a.attributes["data-popup-text"]
        for a in anchors
        if "data-popup-text" in a.attributes
    ]
    if any(popup.count("—") != 1 for popup in popups):
        return None
    return dict(map(squash, popup.lower().split("—")) for popup in popups)


def criteria(html):
    rating = parameter(html, "Народный рейтинг")
    blocks = [
        rating.first("div", classes=f"criterion {name}")
        for name in ("location", "project", "risks")
    ]
    scores = {
        squash(block.first("div", "criterion_label").text): stars(block)
        for block in blocks
    }
    return {} if None in scores else scores


def overall(html):
    block = parameter(html, "Народный рейтинг").first("div", "aggregate")
    votes = block.first("div", "count")
    return (
        (squash(votes.text), *stars(block)) if votes and criteria(html) else (None,) * 3
    )


def builder(html):
    value = parameter(html, "Застройщик")
    name = value.first("a", "link")
    rating = value.first("span", containing="builder-rating")
    return (squash(name.text), squash(rating.text) or "") if name else (None, None)


def address(html):
    value = parameter(html, "Адрес")
    street = value.first("p")
    gps = value.first("a", containing="gps")
    return (squash(street.text), squash(gps.text)) if street and gps else (None, None)


def text_fields(html):
    metro = parameter(html, "Метро").first("a", target="_blank")
    apartments = parameter(html, "Квартиры").first("span", "spl")
    plain_fields = [parameter(html, label) for label in PLAIN_LABELS]
    return [squash(element.text) for element in (metro, apartments, *plain_fields)]


def deadline(html):
    title = (
        parameters_block(html)
        .first("div", classes="card-info deadline")
        .first("div", "title")
    )
    texts = [span.text.strip() for span in title.every("span")]
    return [*texts, ""][:3] if len(texts) > 1 else [None] * 3


def about_complex(html):
    block = parse(html).first("div", classes="card-info description")
    return squash(" ".join(p.text for p in block.every("p"))) if block else None


def _listings(data, job):
    return [fetch for fetch in data.listing_pages if fetch.job == job]


def page_outlines(data):
    for page in data.pages:
        root = parse(page.html)
        nav, article = root.first("nav"), root.first("article")
        links = [a.attributes["href"] for a in nav.every("a") if "href" in a.attributes]
        yield (
            page.page_id,
            root.first("h1").text,
            strip(root.first("div", "ad").text),
            join_with_pipes(links) if nav else None,
            len(article.every("p")) if article else None,
            length_or_none(article.fragments),
        )


def listing_totals(data):
    for fetch in _listings(data, "flats"):
        flat_count = total(fetch.html)
        yield fetch.fetch_id, flat_count, (
            None if flat_count is None else flat_count // 60 + 1
        )


def pager_last_page(data):
    for fetch in _listings(data, "complexes"):
        last_page = parse_last_page(fetch.html)
        past_end = (
            None if None in (last_page, fetch.page_num) else fetch.page_num > last_page
        )
        yield fetch.fetch_id, last_page, past_end


def flat_links(data):
    for fetch in _listings(data, "flats"):
        base_url = data.roots.get(fetch.site)
        for pos, href in enumerate(hrefs(fetch.html)):
            yield fetch.fetch_id, pos, href, (
                None if None in (base_url, href) else base_url + href
            )


def complex_cards(data):
    return [
        (f.fetch_id, *card)
        for f in _listings(data, "complexes")
        for card in parse_cards(f.html)
    ]


def flat_main_attrs(data):
    for fetch in data.flat_pages:
        for label, items in main_attributes(fetch.html).items():
            yield fetch.fetch_id, f"main_{label}", len(items), join_with_pipes(items)


def flat_description(data):
    for fetch in data.flat_pages:
        yield fetch.fetch_id, length_or_none(description(fetch.html)), join_with_pipes(
            description(fetch.html)
        )


def flat_house_attrs(data):
    for fetch in data.flat_pages:
        block = parse(fetch.html).first("div", classes="card-info gkh_house_info")
        for label, value in parse_labelled_elements(
            block, "field_header", "field_value"
        ).items():
            yield fetch.fetch_id, f"sub_{label}", value.text.strip()


def complex_parameters(data):
    for fetch in data.complex_pages:
        block = parameters_block(fetch.html)
        values = block.every("div", "value")
        for label, value in parse_labelled_elements(block).items():
            yield fetch.fetch_id, label, values.index(value), squash(value.text)


def expert_ratings(data):
    return [
        (f.fetch_id, *rating)
        for f in data.complex_pages
        for rating in (parse_grades(f.html) or {}).items()
    ]


def criterion_ratings(data):
    for fetch in data.complex_pages:
        yield from (
            (fetch.fetch_id, name, *score)
            for name, score in criteria(fetch.html).items()
        )


def overall_rating(data):
    return [(fetch.fetch_id, *overall(fetch.html)) for fetch in data.complex_pages]


def builder_and_address(data):
    return [
        (f.fetch_id, *builder(f.html), *address(f.html)) for f in data.complex_pages
    ]


def complex_text_fields(data):
    return [(fetch.fetch_id, *text_fields(fetch.html)) for fetch in data.complex_pages]


def completion_deadline(data):
    return [(fetch.fetch_id, *deadline(fetch.html)) for fetch in data.complex_pages]


def complex_description(data):
    return [(fetch.fetch_id, about_complex(fetch.html)) for fetch in data.complex_pages]


def extractor_outcomes(data):
    counts = {}
    latest_fetches = get_latest_fetches(
        data.complex_pages, "site", "snapshot_date", "url"
    )
    for (site, snapshot_date, _), fetch in latest_fetches.items():
        if not parameters_block(fetch.html):
            continue
        results = {
            "Экспертный рейтинг": parse_grades(fetch.html),
            "Народный рейтинг": overall(fetch.html)[0],
            "Застройщик": builder(fetch.html)[0],
            "Адрес": address(fetch.html)[0],
            **dict(
                zip(
                    ("Метро", "Квартиры", *PLAIN_LABELS),
                    text_fields(fetch.html),
                    strict=True,
                )
            ),
        }
        for label, result in results.items():
            outcome = result is not None if parameter(fetch.html, label) else None
            counts.setdefault((site, snapshot_date, label), Counter())[outcome] += 1
    return [
        (*key, count[True], count[False], count[None]) for key, count in counts.items()
    ]
