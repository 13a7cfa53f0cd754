WITH RECURSIVE links AS (
    SELECT unnest([src, dst]) AS own, unnest([dst, src]) AS other FROM ${product_links}
),
reached (parent_asin, origin) AS (
    SELECT parent_asin, parent_asin FROM ${current_products}
    UNION
    SELECT other, origin FROM reached JOIN links ON own = parent_asin WHERE origin < other
)
SELECT *, count(*) OVER (PARTITION BY family_id) AS family_size
FROM (SELECT parent_asin, min(origin) AS family_id FROM reached GROUP BY parent_asin)
