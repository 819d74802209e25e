-- uses: valid_trades
WITH days AS (
    SELECT DISTINCT user_id, ticker, day, sum(side * shares) OVER (PARTITION BY user_id, ticker ORDER BY day) AS held
    FROM valid_trades
    WHERE side IS NOT NULL
), covered AS (
    SELECT *, min(day) FILTER (held >= 0) OVER (PARTITION BY user_id, ticker ORDER BY day DESC) AS covered_date FROM days
)
SELECT user_id, ticker, min(day) AS start_date, covered_date, count(*) AS traded_days,
       max(-held)::BIGINT AS max_short_shares
FROM covered
WHERE held < 0
GROUP BY ALL
