WITH RECURSIVE verdicts AS (
    SELECT user_id, parent_asin, rating, reviewed_at::DATE AS day
    FROM ${current_reviews}
    WHERE rating IN (1, 5)
),
partners AS (
    SELECT a.user_id AS own, b.user_id AS other
    FROM verdicts AS a JOIN verdicts AS b USING (parent_asin, rating, day)
    WHERE a.user_id <> b.user_id
    GROUP BY own, other
    HAVING count(DISTINCT parent_asin) >= 3
),
reached (user_id, origin) AS (
    SELECT own, own FROM partners
    UNION
    SELECT other, origin FROM reached JOIN partners ON own = user_id
)
SELECT
    user_id,
    min(origin) AS ring_id,
    count(*) AS ring_size,
    (SELECT count(*) FROM partners WHERE own = user_id) AS partners
FROM reached
GROUP BY user_id
HAVING ring_size >= 3
