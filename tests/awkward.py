"""A small dataset of edge-case rows. The malformed pages and files are synthetic."""

import json

from tests.builders import (
    ROOT,
    SITE,
    batch_file,
    cards_html,
    complex_,
    complex_html,
    day,
    fetch,
    flat,
    flat_html,
    links_html,
    listing,
    offer,
    pairs_html,
    request,
)

EDGE_CASE_SITES = ["", "007", "Тверь", "a b+c%20/=d", "town"]
EDGE_CASE_TEXTS = [
    "",
    "\\N",
    "null",
    " a ",
    'a"b',
    "a\\",
    "a,b",
    "a\tb",
    "a\rb",
    "a\r\nb",
    "#x",
    "😀",
    "[1]",
]


def _stars_html(css_class: str, caption: str, *stars: str) -> str:
    star_divs = "".join(f"<div class={star!r}></div>" for star in stars)
    return f'<div class="{css_class}">{caption}{star_divs}</div>'


def _rating_html(
    risks: str = "Риски", votes: str = '<div class="count">3&nbsp;оценки</div>'
) -> str:
    label = '<div class="criterion_label">{}</div>'.format
    return (
        _stars_html("aggregate", votes, "star on", "star half", "on", "off", "star")
        + _stars_html("criterion location", label("Место"), "star half")
        + _stars_html("criterion project", label("\tПроект\n"))
        + _stars_html("criterion risks", risks and label(risks), "star on", "star off")
    )


def _deadline_html(*spans: str) -> str:
    title = "".join(f"<span> {span} </span>" for span in spans)
    return f'<div class="card-info deadline"><div class="title">{title}</div></div>'


def _listing_pages():
    ad_card = '<div class="nwb-list-item"><span class="badge badge-black-list button spl"></div>'
    unlinked = '<div class="nwb-list-item x"><div class="nwb-list-item__title"><a> ЖК </a></div>'
    badge = '<span class="badge  badge-white-list button spl"></span></div>'
    link_variants = (
        '<a class="bind-click title" href="/1"><A CLASS="title  bind-click">no link</A>'
    )
    return [
        listing("flats", None, links_html("/count", total=" 1 20 ")),
        listing("flats", None, None, at=5),
        listing("flats", 0, links_html("/old")),
        listing(
            "flats",
            0,
            links_html("/1", "/2", "/1", "/1 ", "/q?a=1&amp;b=2") + link_variants,
        ),
        listing("flats", 1, links_html("/1", "/3", "/4", "/timeout", "")),
        listing("flats", 2, ""),
        listing("flats", 3, None),
        listing("flats", 4, links_html("/2")),
        listing("flats", None, links_html(total="1&nbsp;200"), snapshot_date=day(2)),
        listing("flats", None, links_html(total="0"), snapshot_date=day(3)),
        listing("flats", 0, None, snapshot_date=day(4)),
        listing("flats", 0, links_html("/1"), site="Nowhere"),
        *[listing("flats", 0, links_html("/1"), site=site) for site in EDGE_CASE_SITES],
        listing(
            "complexes", 1, ad_card + unlinked + badge + cards_html(" /a ", "/b", "/a")
        ),
        listing("complexes", 2, cards_html("/c", last_page="&raquo;")),
        listing(
            "complexes", 3, cards_html("/c", "/d", "/e", "/never", last_page=" 3\n")
        ),
        listing("complexes", 4, cards_html("/c", "/beyond", last_page=3)),
        listing("complexes", None, cards_html("/a", last_page=11)),
        listing("complexes", 1, cards_html(last_page=0), snapshot_date=day(2)),
        listing("complexes", 1, None, snapshot_date=day(3)),
        listing("complexes", 1, cards_html(), snapshot_date=day(4)),
        listing("houses", 1, links_html("/1")),
    ]


def _flat_pages():
    def similar_html(*hrefs: str) -> str:
        anchors = "".join(f"<a href={href!r}>x</a>" for href in hrefs)
        return f'<div class="similar">{anchors}<a></div>'

    main = [
        ("Цена", "ignored"),
        ("Метро", "Парк<br>5 мин"),
        ("Цена", "9 руб. \r\n (3 руб.)"),
        ("АДРЕС", "collides"),
        ("Адрес", "Green\nPark<!-- , -->d&#39;Or<script>'</div>'</script> 1 < 2"),
        ("Срок сдачи", "[2020"),
        (" Этаж", '<div class="value">nested</div>'),
        ("", ""),
    ]
    house = pairs_html(
        [("Тип", "a"), ("Тип", "\xa0b\n c "), ("Пусто", "")],
        "field_header",
        "field_value",
    )
    house = f'<div class="card-info gkh_house_info">{house}<div class="field_header">x</div></div>'
    return [
        fetch("/1", flat_html({"Цена": "old"})),
        fetch(
            "/1",
            flat_html(
                main, "<p>a<p>a</i> b", house + similar_html("/1", "/x", "/nowhere")
            ),
        ),
        fetch("/1", None, at=9),
        fetch("/2", flat_html({"Метро": "Одна", "Срок сдачи": "a<br>b<br>c"}), at=600),
        fetch("/3", flat_html(), at=1),
        fetch("/3", "", at=2),
        fetch("/4", '<div id="info-about">' + similar_html("/z")),
        fetch(
            "/q?a=1&b=2",
            "<DIV ID=info-about></DIV><div id='bottom-text'>cut &amp",
            at=600.000001,
        ),
        fetch("/timeout", None),
        fetch("/timeout", None),
        fetch("/x", similar_html("/y")),
        fetch("/y", similar_html("/x", "/z", "/deep")),
        *[fetch(path, similar_html("/island")) for path in ("/deep/", "/island")],
        *[fetch(path, "<p>") for path in ("/z", "/deep")],
        *[
            fetch("/1", flat_html({"Адрес": "x"}), site=site)
            for site in (*EDGE_CASE_SITES, "Nowhere")
        ],
    ]


def _complex_pages():
    def popups_html(*texts: str) -> str:
        return (
            "".join(f'<a data-popup-text="{text}"></a>' for text in texts) + "<a>?</a>"
        )

    complete = {
        "Экспертный рейтинг": popups_html(
            "ЭКОЛОГИЯ — a > b", "Экология&nbsp;&mdash;\tПлохо", "—"
        ),
        "Народный рейтинг": _rating_html(),
        "Застройщик": '<a class="link">ГК \n Дом</a>',
        "Адрес": '<p>Лесная<p>второй<a class="js-gps">1, 2</a>',
        "Метро": '<a>схема</a><a target="_blank"></a>',
        "Квартиры": '<span class="button spl">1&nbsp;2</span>',
        "Статус продаж": "",
        "Этажей ": "padded",
    }
    partial = {
        "Экспертный рейтинг": popups_html("a — b", "c - d"),
        "Народный рейтинг": _rating_html(risks="Место", votes=""),
        "Застройщик": '<span class="builder-rating-a">4</span>',
        "Адрес": "<p>no position</p>",
        "Квартиры": "12",
    }
    description = '<div class="card-info description">out<p>a\xa0<b>b<p></p><p> c</div>'
    empty = {"Народный рейтинг": _rating_html(risks=""), "Экспертный рейтинг": ""}
    return [
        fetch(
            "/a",
            complex_html(
                complete,
                _deadline_html("Срок сдачи", "Сдан", "2", "extra"),
                description,
            ),
        ),
        fetch("/b", complex_html(partial, _deadline_html("Сдача 1-й оч.", ""))),
        fetch(
            "/c",
            complex_html(
                empty, _deadline_html("alone"), '<div class="card-info description">'
            ),
        ),
        fetch("/d", description),
        fetch("/e", None),
    ]


def _batch_files():
    flats = [
        {
            "main_Адрес": '["a", "b"]',
            "main_Цена": ["1", "(2)"],
            "main_адрес": "",
            "sub_Класс жилья": "",
        },
        {
            "main_Адрес": 5,
            "main_Метро": ["a", None],
            "main_Цена": ["a", 1],
            "x": {"y": "z"},
            "n": None,
        },
        {
            "desc_Описание квартиры": [],
            "main_Срок сдачи": [""],
            "sub_Класс жилья": ["a"],
            "site": "x",
        },
        {},
        {},
    ]
    deeply_nested = {
        "a": {"b": {"c": {"d": {"e": {"f": {"g": {"h": {"i": {"j": 1e-7}}}}}}}}}
    }
    complexes = [
        {
            "Ссылка": 5,
            "Адрес": "flat",
            "Адрес.GPS": "dotted",
            "Народный рейтинг": {"Агрегированый рейтинг": "4"},
        },
        {
            "Адрес": {"GPS": ""},
            "Адрес.GPS": "12",
            "Народный рейтинг": {"Агрегированый рейтинг": 4},
        },
        {
            "empty": {},
            "list": [{"a": 1}],
            "yes": True,
            "no": None,
            "big": 10**25,
            "": {"": "x"},
            "pos": 1,
        },
        deeply_nested,
    ]
    invalid_contents = [
        None,
        "",
        "[{}",
        "[] x",
        "[]]",
        "[],[]",
        "{}",
        "null",
        "[null]",
        "[{}, 1]",
        "[[]]",
        "[{'a': 1}]",
    ]
    return [
        batch_file("flats", "batches_load_4.txt", '[{"main_Адрес": "older"}]'),
        batch_file("flats", "batches_load_004 (2).bak", json.dumps(flats)),
        batch_file("flats", "batches_load_4.txt", "[{", at=9),
        batch_file("flats", "7", ' [{"main_Адрес": "a", "main_Адрес": ["b", "c"]}]\n'),
        batch_file("flats", "index.json", '[{"main_Адрес": "no page"}]'),
        batch_file("flats", "9" * 20, "[]"),
        *[
            batch_file("flats", "batches_load_1.txt", content)
            for content in invalid_contents
        ],
        *[
            batch_file("flats", f"{page}.txt", "[]", snapshot_date=day(2))
            for page in (0, 1, 10)
        ],
        batch_file("flats", "0.txt", "[{}]", site="Nowhere"),
        batch_file(
            "complexes", "page_2.json", json.dumps(complexes, ensure_ascii=False)
        ),
        batch_file("complexes", "page_0.json", '[{"Адрес": {"GPS": "a", "GPS": "b"}}]'),
        batch_file(
            "complexes", "page_1.json", '[{"Ссылка": "/gone"}]', snapshot_date=day(2)
        ),
        batch_file("complexes", "page_1.json", "[]", at=1, snapshot_date=day(2)),
        batch_file("houses", "page_1.json", "[{}]"),
    ]


def _run_requests():
    return [
        request("flats", "0", "older"),
        request("flats", "\xa0+1 ", "shared"),
        request("flats", "1.5", "x", at=9),
        request("flats", "-3", "shared", snapshot_date=day(3)),
        request("flats", "0", "x" * 300, snapshot_date=day(2)),
        request("flats", "0", "odd", site=""),
        request("complexes", "2", "Shared"),
        request("complexes", "0", "empty", snapshot_date=day(2)),
        request("Flats", "0", "x"),
        request(None, None, None, site=None),
        request("flats", None, None, site=None),
        request("flats", "1" * 19, "x"),
        *[request("flats", "0", suffix) for suffix in (None, "", "a\n", "я", "a-b")],
    ]


def _flat_records():
    def make_similar_flat(url: str, day_num: int, floor: str | None) -> dict:
        return flat(
            url,
            day_num,
            {
                "Жилой комплекс": ["ЖК a"],
                "Корпус": [""],
                "Этаж": [floor],
                "Площадь": ["1"],
            },
        )

    prices = [
        "1\xa0000руб",
        "от 5 руб.",
        "0 руб.",
        "1234567890123 руб.",
        "007 руб.",
        "5,5 руб.",
    ]
    sizes = ["0", "0999", "1000", ",5", "3.25.1", "12345678901", "Студия", " 4"]
    duplicate = offer("/copy", 1, 10)
    nulls = {
        "Цена": [None, "5 руб."],
        "Метро": [None, "Парк", None],
        "Адрес": [None],
        "Этаж": None,
    }
    return [
        duplicate,
        duplicate,
        offer("/copy", 1, 99, page_num=3),
        flat("/null"),
        flat(
            "/nulls", 1, nulls, description=[None, "a\nb"], house={"Класс жилья": None}
        ),
        flat(
            "/empty",
            100,
            {"Цена": [], "Этаж": [], "Срок сдачи": []},
            description=[],
            house={},
        ),
        flat(
            "/names",
            100,
            dict.fromkeys(["Шум", "щум", "Sum_2", "sum", "a.b`c", "№", ""], ["x"]),
        ),
        flat(
            "/house",
            100,
            {"Этаж": ["1", "2"]},
            house={"Класс жилья": "a\nb", "Объём, м³": ""},
        ),
        *[
            flat(
                f"/p{text}", 1, {"Цена": [text], "Площадь": ["2,5"], "Метро": ["Парк"]}
            )
            for text in prices
        ],
        *[
            flat(f"/s{text}", 1, dict.fromkeys(["Площадь", "Комнат", "Этаж"], [text]))
            for text in sizes
        ],
        *[
            flat(text, 2, {"Метро": [text, text], "Адрес": [text]}, description=[text])
            for text in EDGE_CASE_TEXTS
        ],
        *[
            offer("/moves", day_num, price)
            for day_num, price in ((1, 5), (2, 5), (3, None), (4, None), (100, 4))
        ],
        *[
            offer("/returns", day_num, price)
            for day_num, price in ((1, 5), (3, 5), (4, 700), (100, 6))
        ],
        *[
            make_similar_flat(*args)
            for args in (
                ("/r1", 1, "1"),
                ("/r2", 2, "1"),
                ("/r2", 3, "2"),
                ("/r0", 4, "2"),
            )
        ],
        *[make_similar_flat(url, 1, None) for url in ("/r8", "/r9")],
        *[offer("/moves", 2, 8, site=site) for site in (*EDGE_CASE_SITES, "Nowhere")],
    ]


def _complex_records():
    def make_deadline(status: str | None, heading: str = "Срок сдачи") -> dict:
        return {heading: {"status": status, "buildings": ""}}

    def make_address(gps: str) -> dict:
        return {"address": None, "gps": gps}

    coordinates = [
        "0,179.999",
        "0 , -179.999",
        "90, 0",
        "90, 77",
        "89.999,-100",
        "91, 0",
        "1, 2\n",
        "1,5, 2",
    ]
    statuses = [
        "4 кв. 2025",
        "Сдан",
        "1 кв. 2026",
        "2 кв. 1900",
        "5 кв. 2020",
        "1 кв. 1899",
    ]
    user_rating = {
        "votes": "1 2\xa03 оценки",
        "score": 0.0,
        "max": 5,
        "criteria": {"Место": None, "Ёж": {}},
    }
    duplicate = complex_(
        "/copy",
        name="ЖК a",
        people=user_rating,
        expert={"a": None, "ёж": "", "еж": "x"},
    )
    return [
        duplicate,
        duplicate,
        complex_(
            "/also",
            name="ЖК a",
            builder={"name": " ДОМ\xa0", "rating": ""},
            white="W",
            expert={},
        ),
        complex_(
            "/sizes",
            floors="от 9 до 1234567890, 017",
            apartments="1234567890",
            ceiling_height="0",
        ),
        complex_(
            "/big",
            floors="9-25",
            apartments="1 240",
            ceiling_height="2,75 м",
            deadline={},
        ),
        complex_(
            "/two",
            deadline={"А": None}
            | make_deadline("1 кв. 2030", "Б")
            | make_deadline("2 кв. 2031"),
        ),
        *[complex_(f"/g{gps}", address=make_address(gps)) for gps in coordinates],
        *[complex_(f"/same{n}", address=make_address("55.5, 37.5")) for n in range(8)],
        complex_(
            "/same0", 2, address=make_address("на карте"), name="жк_A", metro="Ёж"
        ),
        *[
            complex_(
                "/late",
                day_num,
                deadline=make_deadline(status),
                builder={"name": "дом" if day_num > 2 else None},
            )
            for day_num, status in enumerate(statuses, 2)
        ],
        *[
            complex_(f"/t{text}", 3, description=text, floors=text, sales_status=text)
            for text in EDGE_CASE_TEXTS
        ],
        *[complex_("/t", day_num, sales_status=None, black="B") for day_num in (1, 4)],
        *[
            complex_("/same1", 3, site=site, address=make_address("55.5, 37.5"))
            for site in (*EDGE_CASE_SITES, "Nowhere")
        ],
    ]


def _flat_csv_rows():
    cells = [
        *EDGE_CASE_TEXTS,
        None,
        "[]",
        "[ 'a' ,\"b\" ]",
        r"""['a\xa0b', "d'e", 'f\'g', '\\x41', ' h\n']""",
        r'["Ж😀", "\"", "\/", ""]',
        "['cut', 'li",
        "[новое] жильё",
        "['a'] ",
        json.dumps(["long " * 20_000] + ["\n"] * 20_000),
    ]
    rows = [
        {
            "site": SITE,
            "snapshot_date": day(1),
            "row_index": index,
            "address": cell,
            "price": cell,
        }
        for index, cell in enumerate(cells)
    ]
    return rows + rows[:2]


def tables() -> dict[str, list[dict]]:
    malformed = '<nav><a href="">x<a>y<a href=/b?a&amp;b>z</nav><article><p>a<b><p> </p></b>b<h1> T'
    pages = [None, "", "<nav><div class='ad x'> a </div>", malformed, "<!-- <h1>x</h1>"]
    return {
        "sites": [{"site": site, "root": ROOT} for site in (SITE, *EDGE_CASE_SITES)],
        "run_requests": _run_requests(),
        "listing_pages": _listing_pages(),
        "flat_pages": _flat_pages(),
        "complex_pages": _complex_pages(),
        "batch_files": _batch_files(),
        "flat_records": _flat_records(),
        "complex_records": _complex_records(),
        "flat_csv_rows": _flat_csv_rows(),
        "pages": [
            {"page_id": page_id, "html": html} for page_id, html in enumerate(pages)
        ],
    }
