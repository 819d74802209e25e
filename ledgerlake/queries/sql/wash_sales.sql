-- uses: fifo_realized_gains
WITH lots AS MATERIALIZED (
    SELECT *, count(*) OVER in_order AS n, sum(shares) OVER in_order AS upto
    FROM valid_trades
    WINDOW in_order AS (PARTITION BY user_id, ticker, action ORDER BY date, price, shares ROWS UNBOUNDED PRECEDING)
), losses AS (
    SELECT user_id, ticker, sell_date, sum(matched_shares) AS loss_shares, -sum(realized_gain) AS loss,
           max(buy_no) AS last_lot, max(upto) AS sold
    FROM fifo_realized_gains
    JOIN lots USING (user_id, ticker)
    WHERE realized_gain < 0 AND holding_days >= 0 AND side = -1 AND n = sell_no
    GROUP BY ALL
)
SELECT user_id, ticker, sell_date, loss_shares, loss, sum(least(shares, upto - sold)) AS replacement_shares,
       ((loss * 200)::HUGEINT * least(replacement_shares, loss_shares) + loss_shares) // (2 * loss_shares) * 0.01
           AS loss_at_risk
FROM losses
JOIN lots USING (user_id, ticker)
WHERE side = 1 AND n > last_lot AND upto > sold AND abs(day - sell_date) <= 30
GROUP BY user_id, ticker, sell_date, loss_shares, loss
