-- Each document's size, and its source's size and target in the standard mixture.
WITH RECURSIVE sized AS (
    SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT 0::DOUBLE AS level
    UNION
    SELECT (SELECT sum(source_size - if(weight * level > 3 * source_size, 3 * source_size, 0))
                   / sum(if(weight * level > 3 * source_size, 0, weight))
            FROM sources)
    FROM levels
)
SELECT doc_id, size, source_size,
       least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
