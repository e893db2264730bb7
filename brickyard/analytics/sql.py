"""DuckDB SQL reference queries used to independently verify this package's jobs.

The queries are written for clarity on small tables, not for scale.
"""

from brickyard.records.sql import (
    DISTINCT_FLATS_SQL,
    ENTRIES_SQL,
    OFFERS_SQL,
    fragments_sql,
    labels_sql,
)

_FLAT_CTES = f"""
offers AS ({OFFERS_SQL}),
calendar AS (
    SELECT *, lag(snapshot_date) OVER days AS previous_date,
           lead(snapshot_date) OVER days AS next_date, row_number() OVER days AS crawl_number
    FROM (SELECT DISTINCT site, snapshot_date FROM flat_records)
    WINDOW days AS (PARTITION BY site ORDER BY snapshot_date))"""

_COMPLEX_CTES = f"""
entries AS ({ENTRIES_SQL}),
latest AS (
    SELECT * FROM entries
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY site, url)),
distances AS (
    SELECT site, a.url, b.url AS other_url,
           round(2 * 6371000 * asin(sqrt(least(1,
               pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat))
               * pow(sin(radians(b.lon - a.lon) / 2), 2)))))::INT AS metres
    FROM latest a JOIN latest b USING (site) WHERE a.lat IS NOT NULL AND b.lat IS NOT NULL)"""

_REACHABILITY_CTE = """
reached AS (
    SELECT site, url, other_url FROM links
    UNION
    SELECT r.site, r.url, l.other_url
    FROM reached r JOIN links l ON l.site = r.site AND l.url = r.other_url)"""

FLAT_SNAPSHOT_DIFF_SQL = f"""
WITH {_FLAT_CTES},
earlier AS (
    SELECT site, next_date AS snapshot_date, url, price AS old_price, true AS was_offered
    FROM offers JOIN calendar USING (site, snapshot_date)),
later AS (SELECT site, snapshot_date, url, price AS new_price, true AS is_offered FROM offers)
SELECT site, snapshot_date, url, previous_date,
       CASE WHEN was_offered IS NULL THEN 'added' WHEN is_offered IS NULL THEN 'removed'
            WHEN old_price IS DISTINCT FROM new_price THEN 'repriced' END AS change,
       old_price, new_price
FROM (FROM earlier FULL JOIN later USING (site, snapshot_date, url))
JOIN calendar USING (site, snapshot_date)
WHERE previous_date IS NOT NULL AND change IS NOT NULL
"""

FLAT_PRICE_HISTORY_SQL = f"""
WITH {_FLAT_CTES},
runs AS (
    SELECT *, crawl_number - row_number() OVER (PARTITION BY site, url, price
                                                ORDER BY snapshot_date) AS run
    FROM offers JOIN calendar USING (site, snapshot_date))
SELECT site, url, min(snapshot_date) AS valid_from,
       last(next_date ORDER BY snapshot_date) AS valid_to, price, count(*) AS snapshots
FROM runs GROUP BY site, url, price, run
"""

TIME_ON_MARKET_SQL = f"""
WITH {_FLAT_CTES},
flats AS (
    SELECT site, min(snapshot_date) AS first_seen, max(snapshot_date) AS snapshot_date
    FROM flat_records GROUP BY site, url),
durations AS (
    SELECT site, (coalesce(next_date, snapshot_date) - first_seen)::INT AS days,
           count(next_date) AS removed, count(*) - count(next_date) AS still_open
    FROM flats JOIN calendar USING (site, snapshot_date) GROUP BY ALL),
exposed AS (
    SELECT *, sum(removed + still_open) OVER (PARTITION BY site ORDER BY days DESC) AS at_risk
    FROM durations)
SELECT site, days, at_risk::BIGINT AS at_risk, removed, still_open,
       product(1 - removed / at_risk) OVER (PARTITION BY site ORDER BY days) AS survival
FROM exposed
"""

MATCHED_PRICE_INDEX_SQL = f"""
WITH {_FLAT_CTES},
ratios AS (
    SELECT c.site, c.snapshot_date, count(o.price / p.price) AS pairs,
           geomean(o.price / p.price) AS ratio
    FROM calendar c JOIN offers o USING (site, snapshot_date)
    LEFT JOIN offers p ON p.site = c.site AND p.snapshot_date = c.previous_date AND p.url = o.url
    GROUP BY ALL)
SELECT *, 100 * product(coalesce(ratio, 1)) OVER (PARTITION BY site ORDER BY snapshot_date)
          AS price_index
FROM ratios
"""

MARKET_PRICE_SUMMARY_SQL = f"""
WITH priced AS (
    SELECT snapshot_date, site, coalesce({fragments_sql("Комнат")}[1], '') AS rooms,
           price / area AS unit_price
    FROM ({OFFERS_SQL}) WHERE unit_price IS NOT NULL)
SELECT snapshot_date, site, rooms, count(*) AS offers, avg(unit_price) AS mean,
       quantile_cont(unit_price, 0.1) AS p10, quantile_cont(unit_price, 0.5) AS median,
       quantile_cont(unit_price, 0.9) AS p90
FROM priced GROUP BY snapshot_date, CUBE (site, rooms)
"""

PRICE_OUTLIERS_SQL = f"""
WITH priced AS (
    SELECT site, snapshot_date, url, price, price / area AS price_per_m2,
           median(price / area) OVER (PARTITION BY site, snapshot_date) AS site_median
    FROM ({OFFERS_SQL}))
SELECT *, CASE WHEN price_per_m2 > 4 * site_median THEN 'high'
               WHEN price_per_m2 < site_median / 4 THEN 'low' END AS side
FROM priced WHERE side IS NOT NULL
"""

CHEAPEST_FLATS_SQL = f"""
WITH near AS (SELECT *, {fragments_sql("Метро")} AS metro FROM ({OFFERS_SQL}))
SELECT site, snapshot_date, metro[1] AS station,
       (row_number() OVER (PARTITION BY site, snapshot_date, metro[1] ORDER BY price, url))::INT
           AS place,
       url, price, metro[2] AS travel_time
FROM near WHERE price IS NOT NULL AND metro[1] IS NOT NULL QUALIFY place <= 3
"""

LABEL_DRIFT_SQL = f"""
WITH {_FLAT_CTES},
flats AS ({DISTINCT_FLATS_SQL}),
sizes AS (SELECT site, snapshot_date, count(*) AS size FROM flats GROUP BY ALL),
counts AS (
    SELECT site, snapshot_date, field, count(*) AS records
    FROM (SELECT site, snapshot_date, unnest(list_concat({labels_sql("main", "main_")},
                                                         {labels_sql("house", "sub_")})) AS field
          FROM flats)
    GROUP BY ALL),
inherited AS (
    SELECT site, next_date AS snapshot_date, field, true AS known
    FROM counts JOIN calendar USING (site, snapshot_date))
SELECT site, snapshot_date, field, coalesce(records, 0) AS records,
       coalesce(records, 0) / size AS share,
       CASE WHEN previous_date IS NULL THEN 'initial' WHEN known IS NULL THEN 'added'
            WHEN records IS NULL THEN 'dropped' ELSE 'kept' END AS change
FROM (FROM counts FULL JOIN inherited USING (site, snapshot_date, field))
JOIN calendar USING (site, snapshot_date) JOIN sizes USING (site, snapshot_date)
"""

RELISTED_FLAT_GROUPS_SQL = f"""
WITH RECURSIVE prints AS (
    SELECT DISTINCT site, url, {fragments_sql("Жилой комплекс")}[1] AS complex,
           {fragments_sql("Корпус")}[1] AS building, {fragments_sql("Этаж")}[1] AS storey,
           {fragments_sql("Площадь")}[1] AS area
    FROM flat_records),
links AS (
    SELECT site, a.url, b.url AS other_url
    FROM prints a JOIN prints b USING (site, complex, building, storey, area)
    UNION ALL SELECT site, url, url FROM prints),
{_REACHABILITY_CTE}
SELECT site, url, min(other_url) AS group_url, count(*) AS group_size FROM reached GROUP BY ALL
"""

FLATS_WITH_COMPLEX_SQL = f"""
WITH {_FLAT_CTES}, {_COMPLEX_CTES},
dated AS (
    SELECT site, snapshot_date, url, {fragments_sql("Жилой комплекс")}[1] AS name,
           (SELECT max(c.snapshot_date) FROM complex_records c
            WHERE c.site = o.site AND c.snapshot_date <= o.snapshot_date) AS complex_date
    FROM offers o)
SELECT o.site, o.snapshot_date, o.url, complex_date, count(e.url) OVER offer AS candidates,
       e.url AS complex_url, e.builder.name AS builder_name, e.black, e.sales_status
FROM dated o
LEFT JOIN entries e ON e.site = o.site AND e.snapshot_date = complex_date AND e.name = o.name
WINDOW offer AS (PARTITION BY o.site, o.snapshot_date, o.url)
QUALIFY e.url IS NOT DISTINCT FROM min(e.url) OVER offer
"""

COMPLEX_ABSORPTION_SQL = f"""
WITH {_FLAT_CTES},
stock AS (
    SELECT site, snapshot_date, url, complex_url, price / area AS price_per_m2
    FROM offers JOIN ({FLATS_WITH_COMPLEX_SQL}) USING (site, snapshot_date, url)
    WHERE complex_url IS NOT NULL),
today AS (
    SELECT s.site, s.snapshot_date, complex_url, count(*) AS offers,
           count(*) - count(o.url) AS added, median(price_per_m2) AS median_per_m2
    FROM stock s JOIN calendar USING (site, snapshot_date)
    LEFT JOIN offers o ON (o.site, o.snapshot_date, o.url) = (s.site, previous_date, s.url)
    GROUP BY ALL),
earlier AS (
    SELECT s.site, next_date AS snapshot_date, complex_url, count(*) AS had,
           count(*) - count(o.url) AS removed
    FROM stock s JOIN calendar USING (site, snapshot_date)
    LEFT JOIN offers o ON (o.site, o.snapshot_date, o.url) = (s.site, next_date, s.url)
    GROUP BY ALL)
SELECT site, snapshot_date, complex_url, coalesce(offers, 0) AS offers,
       IF(previous_date IS NULL, NULL, coalesce(added, 0)) AS added,
       IF(previous_date IS NULL, NULL, coalesce(removed, 0)) AS removed,
       removed / had AS absorption, median_per_m2
FROM today FULL JOIN earlier USING (site, snapshot_date, complex_url)
JOIN calendar USING (site, snapshot_date)
"""

COMPLEX_CHANGE_LOG_SQL = f"""
WITH cells AS (
    SELECT site, url, snapshot_date,
           unnest(['name', 'white', 'black', 'sales_status', 'builder']) AS field,
           unnest([name, white, black, sales_status, builder.name]) AS new_value
    FROM ({ENTRIES_SQL}))
SELECT site, url, snapshot_date, field, lag(snapshot_date) OVER history AS previous_date,
       lag(new_value) OVER history AS old_value, new_value
FROM cells WINDOW history AS (PARTITION BY site, url, field ORDER BY snapshot_date)
QUALIFY previous_date IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""

DEADLINE_SLIPPAGE_SQL = f"""
WITH dated AS (
    SELECT *, due_date > lag(due_date) OVER (PARTITION BY site, url ORDER BY snapshot_date) AS later
    FROM ({ENTRIES_SQL}) WHERE due_date IS NOT NULL)
SELECT site, url, count(*) AS observations, arg_min(due_date, snapshot_date) AS first_due,
       arg_max(due_date, snapshot_date) AS last_due, count(*) FILTER (later) AS postponements,
       (date_diff('month', first_due, last_due) // 3)::INT AS quarters_slipped
FROM dated GROUP BY site, url
"""

BUILDER_SCORECARD_SQL = rf"""
WITH {_COMPLEX_CTES},
owned AS (
    SELECT site, white, black, people.score AS score, last_due > first_due AS late,
           lower(regexp_replace(builder.name,
               '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) AS builder
    FROM latest LEFT JOIN ({DEADLINE_SLIPPAGE_SQL}) USING (site, url))
SELECT builder, count(*) AS complexes, count(DISTINCT site) AS sites,
       count(*) FILTER (white = 'W') AS white_listed, count(*) FILTER (black = 'B') AS black_listed,
       avg(score) AS mean_score, count(*) FILTER (late) AS postponed
FROM owned WHERE builder != '' GROUP BY builder
"""

NEARBY_COMPLEXES_SQL = f"""
WITH {_COMPLEX_CTES}
SELECT site, url, (row_number() OVER (PARTITION BY site, url ORDER BY metres, other_url))::INT
           AS place,
       other_url AS neighbour_url, metres
FROM distances WHERE url != other_url AND metres <= 2000 QUALIFY place <= 5
"""

COMPLEX_NEIGHBOURHOODS_SQL = f"""
WITH RECURSIVE {_COMPLEX_CTES}, links AS (FROM distances WHERE metres <= 800), {_REACHABILITY_CTE}
SELECT site, url, min(other_url) AS area_url, count(*) AS area_size FROM reached GROUP BY ALL
"""
