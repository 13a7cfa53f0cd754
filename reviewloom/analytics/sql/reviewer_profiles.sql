WITH signed AS (
    SELECT
        *,
        reviewed_at::DATE - lag(reviewed_at::DATE) OVER (PARTITION BY user_id ORDER BY reviewed_at)
            AS pause,
        count(main_category) OVER (PARTITION BY user_id, main_category) AS in_category
    FROM ${categorised_reviews}
    WHERE user_id IS NOT NULL
)
SELECT
    user_id,
    count(*) AS reviews,
    count(*) FILTER (verified) AS verified_reviews,
    count(DISTINCT parent_asin) AS products,
    mean(rating) AS avg_rating,
    sum(helpful_vote)::BIGINT AS helpful_votes,
    min(reviewed_at) AS first_review_at,
    max(reviewed_at) AS last_review_at,
    nullif(max(pause), 0)::INTEGER AS longest_pause_days,
    first(main_category ORDER BY in_category DESC, main_category) AS favourite_category
FROM signed
GROUP BY user_id
