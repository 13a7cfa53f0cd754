WITH titles AS (
    SELECT
        lower(p.title) AS title,
        list_distinct(regexp_extract_all(lower(p.title), '[\p{L}0-9]+')) AS words,
        count(*) AS products
    FROM ${current_products} AS p
    GROUP BY lower(p.title)
),
words AS (SELECT title, products, len(words) AS size, unnest(words) AS word FROM titles)
SELECT
    a.title AS title_a,
    b.title AS title_b,
    count(*) / (a.size + b.size - count(*)) AS similarity,
    a.products AS products_a,
    b.products AS products_b
FROM words AS a JOIN words AS b ON a.word = b.word AND a.title < b.title
GROUP BY a.title, b.title, a.size, b.size, a.products, b.products
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
