WITH pairs AS (
    SELECT *, count(*) OVER (PARTITION BY parent_asin) AS audience
    FROM (SELECT DISTINCT user_id, parent_asin FROM ${current_reviews})
    WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL
)
SELECT
    a.parent_asin,
    (row_number() OVER (PARTITION BY a.parent_asin ORDER BY count(*) DESC, b.parent_asin))::INTEGER
        AS position,
    b.parent_asin AS related_asin,
    count(*) AS shared_reviewers,
    count(*) / a.audience AS confidence,
    confidence / (b.audience / (SELECT count(DISTINCT user_id) FROM pairs)) AS lift
FROM pairs AS a JOIN pairs AS b ON a.user_id = b.user_id AND a.parent_asin <> b.parent_asin
GROUP BY a.parent_asin, b.parent_asin, a.audience, b.audience
HAVING count(*) >= 3
QUALIFY position <= 10
