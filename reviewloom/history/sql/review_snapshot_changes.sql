WITH steps AS (
    SELECT lag(run_date) OVER (ORDER BY run_date) AS earlier, run_date AS later
    FROM (SELECT DISTINCT run_date FROM reviews)
    QUALIFY earlier IS NOT NULL
),
states AS (
    SELECT run_date, user_id, parent_asin, timestamp_ms, max(rating) AS rating,
        max(helpful_vote) AS votes
    FROM ${identified_review_rows}
    GROUP BY ALL
),
o AS (SELECT * FROM steps JOIN states ON run_date = earlier),
n AS (SELECT * FROM steps JOIN states ON run_date = later)
SELECT
    later AS run_date, user_id, parent_asin, timestamp_ms,
    CASE
        WHEN o.run_date IS NULL THEN 'added'
        WHEN n.run_date IS NULL THEN 'removed'
        WHEN o.rating IS DISTINCT FROM n.rating THEN 'rerated'
        WHEN o.votes <> n.votes THEN 'revoted'
    END AS change_type,
    o.rating AS old_rating, n.rating AS new_rating, o.votes AS old_votes, n.votes AS new_votes,
    o.run_date IS NULL AND timestamp_ms < epoch_ms(earlier) AS late
FROM o FULL JOIN n USING (earlier, later, user_id, parent_asin, timestamp_ms)
WHERE change_type IS NOT NULL
