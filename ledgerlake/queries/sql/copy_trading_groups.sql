-- uses: valid_trades
WITH RECURSIVE purchases AS (
    SELECT DISTINCT user_id, ticker, date, price FROM valid_trades WHERE side = 1 AND date <> day
), links AS MATERIALIZED (
    SELECT a.user_id, b.user_id AS other
    FROM purchases a
    JOIN purchases b USING (ticker, date, price)
    WHERE a.user_id <> b.user_id
    GROUP BY a.user_id, b.user_id
    HAVING count(DISTINCT date::DATE) >= 3
), reachable AS (
    SELECT user_id, other FROM links
    UNION
    SELECT r.user_id, l.other FROM reachable r JOIN links l ON l.user_id = r.other
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size, direct_links
FROM reachable
JOIN (SELECT user_id, count(*) AS direct_links FROM links GROUP BY ALL) USING (user_id)
GROUP BY ALL
