SELECT
    product_title,
    row_number() OVER (
        PARTITION BY product_title
        ORDER BY number_of_helpful_votes DESC, review_message NULLS LAST,
            user_rating DESC NULLS LAST, seller NULLS LAST, parent_asin NULLS LAST
    ) AS rn,
    number_of_helpful_votes, review_message, user_rating, seller, parent_asin
FROM ${int_joined_product_data}
