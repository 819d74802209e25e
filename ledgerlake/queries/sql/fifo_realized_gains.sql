-- uses: valid_trades
WITH lots AS MATERIALIZED (
    SELECT *, count(*) OVER in_order AS n, sum(shares) OVER in_order AS upto
    FROM valid_trades
    WINDOW in_order AS (PARTITION BY user_id, ticker, action ORDER BY date, price, shares ROWS UNBOUNDED PRECEDING)
)
SELECT user_id, ticker, b.n AS buy_no, s.n AS sell_no, b.day AS buy_date, s.day AS sell_date,
       (least(b.upto, s.upto) - greatest(b.upto - b.shares, s.upto - s.shares))::BIGINT AS matched_shares,
       s.day - b.day AS holding_days, matched_shares * (s.price - b.price) AS realized_gain
FROM lots b
JOIN lots s USING (user_id, ticker)
WHERE b.side = 1 AND s.side = -1 AND matched_shares > 0
