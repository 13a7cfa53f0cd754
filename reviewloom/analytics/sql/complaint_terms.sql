WITH judged AS (
    SELECT
        main_category, rating, text,
        count(*) FILTER (rating < 3) OVER (PARTITION BY main_category) AS all_negative,
        count(*) FILTER (rating > 3) OVER (PARTITION BY main_category) AS all_positive
    FROM ${categorised_reviews}
    WHERE text IS NOT NULL
),
terms AS (
    SELECT
        main_category,
        term,
        count(*) FILTER (rating < 3) AS negative_reviews,
        count(*) FILTER (rating > 3) AS positive_reviews,
        (negative_reviews + 1) * (all_positive + 2) / ((positive_reviews + 1) * (all_negative + 2))
            AS lift
    FROM (
        SELECT *, unnest(list_distinct(regexp_extract_all(lower(text), '\p{L}+'))) AS term
        FROM judged
    )
    GROUP BY main_category, term, all_negative, all_positive
    HAVING negative_reviews >= 5
)
SELECT
    main_category,
    (row_number() OVER (
        PARTITION BY main_category ORDER BY lift DESC, negative_reviews DESC, term
    ))::INTEGER AS position,
    * EXCLUDE (main_category)
FROM terms
QUALIFY position <= 20
