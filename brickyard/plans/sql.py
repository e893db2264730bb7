"""DuckDB reference queries used to independently verify this package's job results."""

from brickyard.records.sql import (
    CLEAN_FLAT_RECORDS_SQL,
    DISTINCT_COMPLEXES_SQL,
    DISTINCT_FLATS_SQL,
    OFFERS_SQL,
    fragments_sql,
    array_join_sql,
    labels_sql,
)
from brickyard.sources.sql import BATCH_LEDGER_SQL

FLATS_EXPORT_SQL = f"""
SELECT site, string_split(root, '/')[-1] AS host, strftime(snapshot_date, '%Y%m%d') AS stamp,
       * EXCLUDE (site, root, snapshot_date)
FROM ({CLEAN_FLAT_RECORDS_SQL}) JOIN sites USING (site)
"""

COMPLEXES_EXPORT_SQL = f"""
SELECT site, strftime(snapshot_date, '%Y%m%d') AS stamp, page_num, pos,
       name AS Naimenovanie_kompleksa, href AS Ssylka, white AS V_belom_spiske,
       black AS V_cernom_spiske, people.score AS Narodnyj_rejting_Agregirovanyj_rejting,
       builder.name AS Zastrojsik_Nazvanie, builder.rating AS Zastrojsik_Rejting,
       address.gps AS Adres_GPS, floors AS Etajej,
       deadline['Срок сдачи'].status AS Srok_sdaci_Status, description AS O_jilisnom_komplekse
FROM ({DISTINCT_COMPLEXES_SQL}) JOIN sites USING (site)
"""

FLAT_REGISTER_SQL = f"""
SELECT site, url, min(snapshot_date) OVER flat AS first_seen, snapshot_date AS last_seen,
       count(*) OVER flat AS snapshots, {array_join_sql(fragments_sql("Цена"))} AS price_text,
       {array_join_sql(fragments_sql("Адрес"))} AS address,
       snapshot_date = max(snapshot_date) OVER (PARTITION BY site) AS active
FROM ({OFFERS_SQL})
WINDOW flat AS (PARTITION BY site, url)
QUALIFY snapshot_date = max(snapshot_date) OVER flat
"""

FLAT_BATCH_FIGURES_SQL = f"""
WITH objects AS (
    SELECT *, coalesce(len({labels_sql("main")}), 0) + coalesce(len({labels_sql("house")}), 0)
              + (description IS NOT NULL)::INT AS key_count,
           coalesce(len([v FOR v IN map_values(main) IF list_count(v) > 1]), 0)
              + (description IS NOT NULL)::INT AS lists,
           {fragments_sql("Этаж")} AS storey
    FROM ({DISTINCT_FLATS_SQL}))
SELECT site, snapshot_date, page_num, count(*) AS records, sum(key_count)::BIGINT AS fields,
       sum(lists)::BIGINT AS list_fields,
       coalesce(string_agg(coalesce(storey[1], ''), '|' ORDER BY pos)
                FILTER (len(storey) < 2), '') AS floors
FROM objects GROUP BY site, snapshot_date, page_num
UNION ALL
SELECT site, snapshot_date, max(page_num) + 1, 0, 0, 0, ''
FROM flat_records GROUP BY site, snapshot_date
"""

COMPLEX_BATCH_FIGURES_SQL = f"""
SELECT site, snapshot_date, page_num, count(*) AS records,
       (4 * count(*) + count(expert) + count(people) + count(builder) + count(address)
        + count(metro) + count(sales_status) + count(apartments) + count(floors)
        + count(ceiling_height) + count(project_type) + count(parking) + count(description)
        + coalesce(sum(len({labels_sql("deadline")})), 0))::BIGINT AS fields,
       string_agg(href, '|' ORDER BY pos) AS links, sum(people.score) AS score_sum
FROM ({DISTINCT_COMPLEXES_SQL}) GROUP BY site, snapshot_date, page_num
"""

RESUME_POINTS_SQL = f"""
WITH pages AS (
    SELECT job, site, snapshot_date, IF(status = 'current', page_num, NULL) AS page_num
    FROM ({BATCH_LEDGER_SQL})
    UNION SELECT job, site, snapshot_date, NULL FROM listing_pages),
crawls AS (
    SELECT job, site, snapshot_date, count(page_num) AS batches, max(page_num) AS highest,
           list(coalesce(page_num, -1)) AS done, IF(job = 'flats', 0, 1) AS first_page
    FROM pages WHERE job IN ('flats', 'complexes') GROUP BY job, site, snapshot_date)
SELECT job, site, snapshot_date, batches,
       IF(job = 'flats', batches, coalesce(highest, 0) + 1) AS next_page,
       [n FOR n IN range(first_page, batches + 2) IF NOT list_contains(done, n)][1] AS first_gap
FROM crawls
"""
