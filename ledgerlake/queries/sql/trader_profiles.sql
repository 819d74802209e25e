-- uses: valid_trades
SELECT user_id, count(*) AS trade_count, count(DISTINCT ticker) AS ticker_count, avg(shares * price) AS mean_amount,
       count(*) FILTER (side = 1) / count(*) AS buy_share
FROM valid_trades
GROUP BY user_id
