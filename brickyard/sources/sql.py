"""DuckDB reference queries used to independently verify the results of this package's jobs."""

CURRENT_PAGES_SQL = """
WITH fetches AS (
    SELECT 'listing_pages' AS source, * FROM listing_pages
    UNION ALL BY NAME SELECT 'flat_pages' AS source, * FROM flat_pages
    UNION ALL BY NAME SELECT 'complex_pages' AS source, * FROM complex_pages)
SELECT source, site, snapshot_date, url, count(*) AS fetches, count(*) - count(html) AS timeouts,
       count(DISTINCT html) AS versions,
       last(fetch_id ORDER BY fetched_at, fetch_id) FILTER (html IS NOT NULL) AS fetch_id,
       last(sha256(html) ORDER BY fetched_at, fetch_id) FILTER (html IS NOT NULL) AS sha256
FROM fetches GROUP BY source, site, snapshot_date, url
"""

BATCH_LEDGER_SQL = """
WITH parsed AS (
    SELECT *, try_cast(regexp_extract(file_name, '[0-9]+') AS BIGINT) AS page_num,
           CASE WHEN json_valid(content) THEN content END AS document
    FROM batch_files),
counted AS (
    SELECT *, CASE WHEN json_type(document) = 'ARRAY'
                    AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
                   THEN json_array_length(document)::BIGINT END AS records
    FROM parsed)
SELECT file_id, job, site, snapshot_date, page_num, records,
       CASE WHEN page_num IS NULL THEN 'no_page' WHEN records IS NULL THEN 'unreadable'
            WHEN count(records) OVER newer > 1 THEN 'superseded' ELSE 'current' END AS status
FROM counted
WINDOW newer AS (PARTITION BY job, site, snapshot_date, page_num
                 ORDER BY written_at DESC, file_id DESC)
"""
