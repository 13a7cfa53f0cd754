WITH days AS (
    SELECT
        parent_asin,
        reviewed_at::DATE AS review_day,
        count(*) AS reviews,
        count(DISTINCT user_id) AS reviewers,
        count(*) FILTER (NOT verified) AS unverified_reviews,
        mean(rating) AS avg_rating
    FROM ${current_reviews}
    WHERE parent_asin IS NOT NULL AND reviewed_at IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT parent_asin, review_day, reviews, (
        SELECT coalesce(sum(b.reviews), 0)::BIGINT FROM days AS b
        WHERE b.parent_asin = d.parent_asin AND d.review_day - b.review_day BETWEEN 1 AND 30
    ) AS prior_reviews, reviewers, unverified_reviews, avg_rating
    FROM days AS d
    WHERE reviews >= 5
)
SELECT * FROM compared WHERE 6 * reviews >= prior_reviews
