"""Reference parsers for batch files and CSV cells, and expected rows of the jobs that read them."""

import ast
import json
import re
from collections import defaultdict
from itertools import count

from tests.by_hand.dom import length_or_none, join_with_pipes

LATIN = dict(
    zip(
        "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
        "abvgdeejzijklmnoprstufhccss_y_eua",
        strict=True,
    )
)
COMPLEX_PATHS = (
    "Наименование комплекса",
    "Ссылка",
    "В белом списке",
    "В чёрном списке",
    "Экспертный рейтинг/экология",
    "Народный рейтинг/Агрегированый рейтинг",
    "Народный рейтинг/Детальный рейтинг/Место/Оценка",
    "Застройщик/Название",
    "Застройщик/Рейтинг",
    "Адрес/Адрес",
    "Адрес/GPS",
    "Статус продаж",
    "Срок сдачи/Статус",
    "О жилищном комплексе",
)


def objects(content):
    try:
        parsed = json.loads(content or "")
    except ValueError:
        return None
    return (
        parsed
        if type(parsed) is list and all(type(x) is dict for x in parsed)
        else None
    )


def page_number(file_name):
    digits = re.search("[0-9]+", file_name)
    return int(digits[0]) if digits and int(digits[0]) < 2**63 else None


def get_latest_batches(data, job):
    """Return the latest valid batch file for each site, snapshot date and page."""
    return {
        (file.site, file.snapshot_date, page_number(file.file_name)): file
        for file in sorted(
            data.batch_files, key=lambda file: (file.written_at, file.file_id)
        )
        if file.job == job
        and None not in (page_number(file.file_name), objects(file.content))
    }


def iter_latest_objects(data, job):
    for page_key, file in get_latest_batches(data, job).items():
        yield from (
            ((*page_key, pos), record)
            for pos, record in enumerate(objects(file.content))
        )


def _all_objects(data, job):
    for file in data.batch_files:
        if file.job == job:
            yield from (
                (file.file_id, *entry)
                for entry in enumerate(objects(file.content) or [])
            )


def fragments(value):
    if isinstance(value, str):
        return [value] if value else []
    return value if type(value) is list and all(type(x) is str for x in value) else None


def listed(items):
    return (
        None if items is None else ", ".join(item for item in items if item is not None)
    )


def join_as_single_line(items):
    return None if items is None else listed(items).replace("\n", "")


def clean_flat_values(main, description):
    """Return the cleaned values of a flat's ten fixed columns."""
    metro = main.get("Метро") or [""]
    deadline = main.get("Срок сдачи") or [""]
    price = re.split("[\t\r\n]", re.sub("[()]", "", "\n".join(main.get("Цена") or [])))
    return (
        join_as_single_line(main.get("Адрес")),
        join_as_single_line(description),
        *((metro[0], metro[1], metro[-1]) if len(metro) > 1 else (metro[0], "", "")),
        price[0],
        price[-1],
        *(
            ("", deadline[0], deadline[-1])
            if len(deadline) > 1
            else (deadline[0].replace("[", ""), "", "")
        ),
    )


def complex_values(record):
    """Yield the values of a complex's fixed columns."""
    for path in COMPLEX_PATHS:
        value = record
        for key in path.split("/"):
            value = value.get(key) if isinstance(value, dict) else None
        if path.startswith("Народный"):
            yield float(value) if type(value) in (int, float) else None
        else:
            yield value if isinstance(value, str) else None


def column_names(keys, reserved_names=()):
    names = {}
    for key in sorted(keys):
        letters = [
            LATIN.get(char) or LATIN.get(char.lower(), "").upper() or char
            for char in key
        ]
        base_name = re.sub(r"[^A-Za-z0-9_]+", "_", "".join(letters).replace(" ", "_"))
        used_names = {name.lower() for name in (*reserved_names, *names.values())}
        candidates = (base_name if n == 1 else f"{base_name}_{n}" for n in count(1))
        names[key] = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
    return names


def cell_fragments(cell):
    if cell and cell[0] + cell[-1] == "[]":
        for decode in (json.loads, ast.literal_eval):
            try:
                if (items := fragments(decode(cell))) is not None:
                    return items
            except (ValueError, SyntaxError):
                continue
    return fragments(cell)


def _drop_null_values(mapping):
    return {key: value for key, value in (mapping or {}).items() if value is not None}


def _distinct_flats(data):
    return {
        (r.site, r.snapshot_date, r.page_num, r.pos): r for r in data.flat_records
    }.values()


def _distinct_csv_rows(data):
    return {(r.site, r.snapshot_date, r.row_index): r for r in data.flat_csv_rows}


def _attributes(record):
    main = {
        f"main_{label}": join_as_single_line(items)
        for label, items in _drop_null_values(record.main).items()
    }
    return main | {
        f"sub_{label}": text for label, text in _drop_null_values(record.house).items()
    }


def flats_publish_batches(data):
    for record_key, flat in iter_latest_objects(data, "flats"):
        main = {
            key[5:]: fragments(value)
            for key, value in flat.items()
            if key[:5] == "main_"
        }
        yield *record_key, *clean_flat_values(
            main, fragments(flat.get("desc_Описание квартиры"))
        )


def complexes_publish_batches(data):
    return [
        (*key, *complex_values(record))
        for key, record in iter_latest_objects(data, "complexes")
    ]


def read_flat_batches(data):
    for file_id, pos, flat in _all_objects(data, "flats"):
        for key, value in flat.items():
            if (items := fragments(value)) is not None:
                yield file_id, pos, key, isinstance(value, list), len(
                    items
                ), join_with_pipes(items)


def flatten_complex_batches(data):
    def iter_leaves(value, path):
        if isinstance(value, dict):
            for key, child in value.items():
                yield from iter_leaves(child, [*path, key])
        elif isinstance(value, str):
            yield ".".join(path), value, None
        elif type(value) in (int, float):
            yield ".".join(path), None, float(value)

    for file_id, pos, record in _all_objects(data, "complexes"):
        yield from ((file_id, pos, *leaf) for leaf in iter_leaves(record, []))


def csv_cells_to_fragments(data):
    for key, row in _distinct_csv_rows(data).items():
        for field in ("address", "metro", "price", "deadline", "description"):
            items = cell_fragments(getattr(row, field))
            yield *key, field, length_or_none(items), join_with_pipes(items)


def flat_history_union(data):
    for (site, day, _), row in _distinct_csv_rows(data).items():
        location = [listed(cell_fragments(cell)) for cell in (row.address, row.metro)]
        yield "csv", site, day, None, None, *location, None
    for row in _distinct_flats(data):
        location = [
            listed(_drop_null_values(row.main).get(label))
            for label in ("Адрес", "Метро")
        ]
        house_class = _drop_null_values(row.house).get("Класс жилья")
        yield "records", row.site, row.snapshot_date, row.page_num, row.url, *location, house_class
    for record_key, flat in iter_latest_objects(data, "flats"):
        location = [
            listed(fragments(flat.get(key))) for key in ("main_Адрес", "main_Метро")
        ]
        text = flat.get("sub_Класс жилья")
        yield "batches", *record_key[:3], None, *location, (
            text if isinstance(text, str) else None
        )


def published_column_names(data):
    keys = {
        "flats": {key for row in data.flat_records for key in _attributes(row)},
        "complexes": set(),
    }
    for row in data.complex_records:
        keys["complexes"] |= {
            f"Экспертный рейтинг.{topic}" for topic in _drop_null_values(row.expert)
        }
        for heading in _drop_null_values(row.deadline):
            keys["complexes"] |= {f"{heading}.Статус", f"{heading}.Количество корпусов"}
        for label in _drop_null_values((row.people or {}).get("criteria")):
            prefix = f"Народный рейтинг.Детальный рейтинг.{label}"
            keys["complexes"] |= {
                f"{prefix}.Оценка",
                f"{prefix}.Максимально возможная оценка",
            }
    return [(job, *entry) for job in keys for entry in column_names(keys[job]).items()]


def snapshot_table_replace(data):
    latest_date = max((row.snapshot_date for row in data.flat_records), default=None)
    flats = [
        _attributes(row)
        for row in _distinct_flats(data)
        if row.snapshot_date == latest_date
    ]
    for key, name in column_names({key for flat in flats for key in flat}).items():
        values = [flat[key] for flat in flats if key in flat]
        yield name, len(values), values.count(""), len(flats)


def imported_files(data):
    latest_contents = {
        (file.job, file.site, file.snapshot_date, file.file_name): file.content or ""
        for file in sorted(
            data.batch_files, key=lambda file: (file.written_at, file.file_id)
        )
        if file.job in ("flats", "complexes")
    }
    for file_key, content in latest_contents.items():
        records = objects(content)
        field_count = None if records is None else sum(map(len, records))
        yield *file_key, len(content.encode()), length_or_none(records), field_count


def _non_null_paths(record, prefix=""):
    for key, value in record.items():
        if isinstance(value, dict):
            yield from _non_null_paths(value, f"{prefix}{key}.")
        elif value is not None:
            yield prefix + key, value


def published_complex_cells(data):
    """Yield non-null, empty-string and total row counts per crawl and column of the wide table."""
    fixed_columns = column_names(path.replace("/", ".") for path in COMPLEX_PATHS)
    fixed_names = [fixed_columns[path.replace("/", ".")] for path in COMPLEX_PATHS]
    records = list(iter_latest_objects(data, "complexes"))
    extra_paths = {
        path for _, record in records for path, _ in _non_null_paths(record)
    } - set(fixed_columns)
    names = column_names(
        extra_paths, ["site", "snapshot_date", "page_num", "pos", *fixed_names]
    )
    rows_by_crawl = defaultdict(list)
    for record_key, record in records:
        row = {
            names[path]: value
            for path, value in _non_null_paths(record)
            if path in names
        }
        row |= zip(fixed_names, complex_values(record), strict=True)
        rows_by_crawl[record_key[:2]].append(row)
    for crawl_key, rows in rows_by_crawl.items():
        for name in (*fixed_names, *names.values()):
            if values := [row[name] for row in rows if row.get(name) is not None]:
                yield *crawl_key, name, len(values), values.count(""), len(rows)
