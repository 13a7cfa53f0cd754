WITH members AS (
    SELECT
        parent_asin, price, depth::INTEGER AS depth,
        coalesce(array_to_string(names[1:depth], ' > '), '') AS node_path,
        if(depth > 0, coalesce(array_to_string(names[1:depth - 1], ' > '), ''), NULL) AS parent_path
    FROM (
        SELECT *, unnest(generate_series(0, coalesce(len(names), 0))) AS depth
        FROM (SELECT *, string_split(category_path, ' > ') AS names FROM ${current_products})
    )
),
priced AS (
    SELECT depth, node_path, parent_path, count(*) AS products, mean(price) AS avg_price
    FROM members
    GROUP BY ALL
),
reviewed AS (
    SELECT depth, node_path, count(run_date) AS reviews, mean(rating) AS avg_rating
    FROM members LEFT JOIN ${current_reviews} USING (parent_asin)
    GROUP BY ALL
)
SELECT
    node.depth, node.node_path, products, avg_price, own.reviews, own.avg_rating,
    own.reviews / nullif(parent.reviews, 0) AS share_of_parent
FROM priced AS node
JOIN reviewed AS own ON own.depth = node.depth AND own.node_path = node.node_path
LEFT JOIN reviewed AS parent ON parent.depth = node.depth - 1 AND parent.node_path = parent_path
