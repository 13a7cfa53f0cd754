SELECT
    parent_asin, average_rating, number_of_ratings,
    count(rating) AS rated_reviews,
    (((200 * sum(rating) + count(rating)) // (2 * count(rating)))::INTEGER * 0.01)::DECIMAL(3, 2)
        AS review_rating,
    (average_rating - review_rating)::DECIMAL(3, 2) AS gap,
    CASE
        WHEN gap IS NULL OR rated_reviews < 5 THEN 'unknown'
        WHEN gap >= 0.5 THEN 'overstated'
        WHEN gap <= -0.5 THEN 'understated'
        ELSE 'consistent'
    END AS verdict,
    (rated_reviews > number_of_ratings) IS TRUE AS count_conflict
FROM ${current_products} LEFT JOIN ${current_reviews} USING (parent_asin)
GROUP BY parent_asin, average_rating, number_of_ratings
