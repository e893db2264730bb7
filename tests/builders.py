"""Builders for small input tables. All sites, pages and records in the tests are synthetic."""

import datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brickyard.sources.tables import SCHEMAS

SITE, ROOT = "Town", "https://town.test"
_ids = count(1)


def day(number: int) -> datetime.date:
    return datetime.date(2024, 1, 1) + datetime.timedelta(number - 1)


def timestamp_at(seconds: float) -> datetime.datetime:
    return datetime.datetime(2024, 1, 1) + datetime.timedelta(seconds=seconds)


def _row(**columns) -> dict:
    return {"site": SITE, "snapshot_date": day(1), **columns}


def fetch(
    path: str, html: str | None, at: float = 0, root: str = ROOT, **columns
) -> dict:
    return _row(
        fetch_id=next(_ids),
        url=root + path,
        fetched_at=timestamp_at(at),
        html=html,
        **columns,
    )


def listing(job: str, page_num: int | None, html: str | None, **columns) -> dict:
    return fetch(f"/{job}?page={page_num}", html, job=job, page_num=page_num, **columns)


def batch_file(
    job: str, name: str, content: str | None, at: float = 0, **columns
) -> dict:
    fields = {
        "file_id": next(_ids),
        "file_name": name,
        "written_at": timestamp_at(at),
        "content": content,
    }
    return _row(job=job, **fields, **columns)


def request(
    job: str | None, limit: str | None, suffix: str | None, at: float = 0, **columns
) -> dict:
    fields = {
        "job": job,
        "page_limit": limit,
        "table_suffix": suffix,
        "requested_at": timestamp_at(at),
    }
    return _row(request_id=next(_ids), **fields, **columns)


def flat(url: str, on: int = 1, main: dict | None = None, **columns) -> dict:
    key_fields = {"snapshot_date": day(on), "page_num": 0, "pos": next(_ids)}
    return _row(**key_fields, url=url, main=main) | columns


def offer(url: str, on: int, price: int | None, **columns) -> dict:
    price_text = "по запросу" if price is None else f"{price} руб."
    return flat(url, on, {"Цена": [price_text], "Площадь": ["10 м²"]}, **columns)


def complex_(url: str, on: int = 1, **columns) -> dict:
    key_fields = {"snapshot_date": day(on), "page_num": 1, "pos": next(_ids)}
    return (
        _row(**key_fields, url=url, name=f"ЖК {url}", href=url, white="", black="")
        | columns
    )


def pairs_html(pairs, name_class: str = "name", value_class: str = "value") -> str:
    pairs = pairs.items() if isinstance(pairs, dict) else pairs
    return "".join(
        f'<div class="{name_class}">{k}</div><div class="{value_class}">{v}</div>'
        for k, v in pairs
    )


def flat_html(pairs=(), description: str = "", trailing_html: str = "") -> str:
    return f'<div id="info-about">{pairs_html(pairs)}</div><div id="bottom-text">{description}</div>{trailing_html}'


def complex_html(pairs=(), inner_html: str = "", trailing_html: str = "") -> str:
    return f'<div id="parameters-block">{pairs_html(pairs)}{inner_html}</div>{trailing_html}'


def links_html(*hrefs: str, total: str = "") -> str:
    counts = f'<span class="count">7</span><span class="count">{total}</span>'
    return counts + "".join(
        f'<a class="title bind-click" href="{href}">x</a>' for href in hrefs
    )


def cards_html(*hrefs: str, last_page: int | str = 9) -> str:
    template = '<div class="nwb-list-item"><div class="nwb-list-item__title"><a href="{0}">ЖК {0}</a>'
    cards = "".join(template.format(href) + "</div></div>" for href in hrefs)
    return f'{cards}<div class="page">99</div><div class="page">{last_page}</div>'


def _arrow_table(table_name: str, rows) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_df(spark, table_name: str, rows):
    """Create a DataFrame from the rows using the schema of the named input table."""
    return spark.createDataFrame(_arrow_table(table_name, rows), SCHEMAS[table_name])


def write_tables(folder: Path, **tables) -> str:
    """Write all input tables as Parquet. By default, `sites` has one row and the rest are empty."""
    folder.mkdir(exist_ok=True)
    tables.setdefault("sites", [{"site": SITE, "root": ROOT}])
    for name in SCHEMAS:
        pq.write_table(
            _arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def append_stream_file(folder: Path, table_name: str, rows) -> None:
    """Atomically add a Parquet file to a streaming source table."""
    temp_path = folder / f"{table_name}.parquet" / ".draft"
    temp_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(table_name, rows), temp_path)
    temp_path.rename(temp_path.with_name(f"{next(_ids)}.parquet"))
