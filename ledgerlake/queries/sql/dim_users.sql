-- uses: valid_trades
SELECT user_id, min(day) AS first_trade_date, max(day) AS last_trade_date, count(*) AS total_trades,
       count(*) FILTER (side = 1) AS total_buys, count(*) FILTER (side = -1) AS total_sells,
       count(DISTINCT ticker) AS unique_stocks_traded, sum(value) AS total_trade_volume
FROM valid_trades
GROUP BY user_id
