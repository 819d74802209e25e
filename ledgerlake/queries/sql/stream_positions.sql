-- uses: valid_trades
SELECT user_id, ticker, count(*) AS trade_count, coalesce(sum(side * shares), 0)::BIGINT AS shares_held,
       coalesce(sum(value) FILTER (side = 1), 0) AS total_bought, coalesce(sum(value) FILTER (side = -1), 0) AS total_sold,
       max(date) AS last_trade_at
FROM valid_trades
GROUP BY ALL
