"""DuckDB reference queries used to independently verify this package's job results."""

from brickyard.functions.text import TRANSLITERATION

_QUALIFY_FIRST_LISTED = """
QUALIFY row_number() OVER (PARTITION BY site, snapshot_date, url ORDER BY page_num, pos) = 1"""
_QUALIFY_UNIQUE_POSITION = """
QUALIFY row_number() OVER (PARTITION BY site, snapshot_date, page_num, pos) = 1"""

DISTINCT_FLATS_SQL = f"SELECT * FROM flat_records {_QUALIFY_UNIQUE_POSITION}"
DISTINCT_COMPLEXES_SQL = f"SELECT * FROM complex_records {_QUALIFY_UNIQUE_POSITION}"


def fragments_sql(label: str) -> str:
    return f"list_filter(main['{label}'], lambda item: item IS NOT NULL)"


def array_join_sql(items: str, separator: str = "', '") -> str:
    return f"IF({items} IS NULL, NULL, coalesce(array_to_string({items}, {separator}), ''))"


def labels_sql(map_col: str, prefix: str = "") -> str:
    return (
        f"['{prefix}' || e.key FOR e IN map_entries({map_col}) IF e.value IS NOT NULL]"
    )


CLEAN_FLAT_RECORDS_SQL = rf"""
WITH parts AS (
    SELECT *, {fragments_sql("Метро")} AS metro, {fragments_sql("Срок сдачи")} AS deadline,
           regexp_split_to_array(
               translate({array_join_sql(fragments_sql("Цена"), "chr(10)")}, '()', ''), '[\t\r\n]'
           ) AS price
    FROM ({DISTINCT_FLATS_SQL}))
SELECT site, snapshot_date, page_num, pos, url,
       replace({array_join_sql(fragments_sql("Адрес"))}, chr(10), '') AS main_Adres,
       replace({array_join_sql("description")}, chr(10), '') AS desc_Opisanie_kvartiry,
       coalesce(metro[1], '') AS main_Metro_stancia,
       coalesce(metro[2], '') AS main_Metro_vrema,
       IF(len(metro) > 1, metro[-1], '') AS main_Metro_dop,
       coalesce(price[1], '') AS main_Cena_vsego,
       coalesce(price[-1], '') AS main_Cena_metr,
       IF(len(deadline) = 1, replace(deadline[1], '[', ''), '') AS main_Srok_sdaci_tekusij,
       IF(len(deadline) > 1, deadline[1], '') AS main_Srok_sdaci_perenos,
       IF(len(deadline) > 1, deadline[-1], '') AS main_Srok_sdaci_izmenenia
FROM parts
"""

# The full record for each offer, plus its parsed price and area.
OFFERS_SQL = rf"""
SELECT *,
       nullif(try_cast(regexp_extract(translate({fragments_sql("Цена")}[1], ' ' || chr(160), ''),
                                      '^([0-9]{{1,12}})руб', 1) AS BIGINT), 0) AS price,
       nullif(try_cast(replace(regexp_extract({fragments_sql("Площадь")}[1],
                                              '^[0-9]+([.,][0-9]+)?'), ',', '.') AS DOUBLE), 0)
           AS area
FROM flat_records {_QUALIFY_FIRST_LISTED}
"""

FLAT_OFFERS_SQL = f"""
WITH offers AS (
    SELECT *, try_cast(regexp_extract({fragments_sql("Комнат")}[1], '^[0-9]+') AS INT)
               AS room_count,
           try_cast(regexp_extract({fragments_sql("Этаж")}[1], '^[0-9]+') AS INT) AS storey
    FROM ({OFFERS_SQL}))
SELECT site, snapshot_date, url, price, area, price / area AS price_per_m2,
       CASE WHEN {fragments_sql("Комнат")}[1] = 'Студия' THEN 0
            WHEN room_count <= 999 THEN room_count END AS rooms,
       CASE WHEN storey <= 999 THEN storey END AS floor,
       {fragments_sql("Жилой комплекс")}[1] AS complex_name, {fragments_sql("Метро")}[1] AS station
FROM offers
"""

# The full record for each complex and crawl, plus its parsed coordinates and due date.
ENTRIES_SQL = rf"""
WITH entries AS (
    SELECT *, deadline[list_min({labels_sql("deadline")})].status AS due_text,
           try_cast(trim(split_part(address.gps, ',', 1)) AS DOUBLE) AS north,
           try_cast(trim(split_part(address.gps, ',', 2)) AS DOUBLE) AS east,
           regexp_full_match(address.gps, '-?[0-9]+(\.[0-9]+)? *, *-?[0-9]+(\.[0-9]+)?')
               AND abs(north) <= 90 AND abs(east) <= 180 AS located
    FROM complex_records {_QUALIFY_FIRST_LISTED})
SELECT *, IF(located, north, NULL) AS lat, IF(located, east, NULL) AS lon,
       CASE WHEN regexp_full_match(due_text, '[1-4] кв\. [0-9]{{4}}') AND due_text[-4:] >= '1900'
            THEN make_date(due_text[-4:]::INT, due_text[1]::INT * 3 - 2, 1) END AS due_date
FROM entries
"""

COMPLEX_FACTS_SQL = f"""
WITH entries AS (
    SELECT *, [n::INT FOR n IN regexp_extract_all(floors, '[0-9]+') IF length(n) <= 9] AS storeys,
           regexp_extract(translate(apartments, ' ' || chr(160), ''), '^[0-9]+') AS flats,
           regexp_extract(translate(people.votes, ' ' || chr(160), ''), '^[0-9]+') AS voters
    FROM ({ENTRIES_SQL}))
SELECT site, snapshot_date, url, lat, lon, due_date,
       IF(length(flats) <= 9, try_cast(flats AS INT), NULL) AS apartments,
       IF(length(voters) <= 9, try_cast(voters AS INT), NULL) AS votes,
       list_min(storeys) AS floors_min, list_max(storeys) AS floors_max,
       try_cast(replace(regexp_extract(ceiling_height, '^[0-9]+([.,][0-9]+)?'), ',', '.')
                AS DOUBLE) AS ceiling_m
FROM entries
"""

TRANSLITERATED_NAMES_SQL = f"""
WITH names AS (
    SELECT 'complex' AS kind, name FROM complex_records
    UNION SELECT 'builder', builder.name FROM complex_records
    UNION SELECT 'station', metro FROM complex_records),
spelt AS (
    SELECT *, translate(name, '{"".join(TRANSLITERATION)}',
                              '{"".join(TRANSLITERATION.values())}') AS latin
    FROM names WHERE name IS NOT NULL)
SELECT *, count(*) OVER (PARTITION BY kind, translate(latin, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                             'abcdefghijklmnopqrstuvwxyz')) AS alike
FROM spelt
"""
