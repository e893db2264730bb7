"""Reference DuckDB SQL used to independently verify the results of some corpus queries."""

# Returns each document's size along with its source's total and target sizes. Targets use
# water-filling: the level is the size allocated per unit of weight, computed as the maximum over k
# of the level obtained by capping the k sources that saturate first.
SOURCE_TARGETS_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [3, 1, 2][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
    FROM sized GROUP BY source),
levels AS (
    SELECT (2 * sum(source_size) OVER rest - 0.5 * sum(source_size) OVER ())
           / sum(weight) OVER rest AS level
    FROM sources
    WINDOW rest AS (ORDER BY source_size / weight DESC))
SELECT doc_id, size, source_size,
       least(2 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""
