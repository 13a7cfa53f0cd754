SELECT
    grouping(main_category, review_year, rating, verified)::INTEGER AS rolled_up,
    main_category, review_year, rating, verified,
    count(*) AS reviews,
    count(*) - count(text) AS reviews_without_text,
    count(DISTINCT user_id) AS reviewers,
    count(DISTINCT parent_asin) AS products,
    mean(helpful_vote) AS avg_helpful_votes
FROM (SELECT *, year(reviewed_at)::INTEGER AS review_year FROM ${categorised_reviews})
GROUP BY CUBE (main_category, review_year, rating, verified)
HAVING count(*) > 0
