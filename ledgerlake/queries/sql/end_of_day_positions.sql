-- uses: valid_trades
SELECT DISTINCT user_id, ticker, day AS transaction_date, (sum(side * shares) OVER days)::BIGINT AS cumulative_shares,
       sum(if(side = 1, value, 0)) OVER days AS cumulative_cost_basis,
       sum(if(side = -1, value, 0)) OVER days AS cumulative_sell_proceeds
FROM valid_trades
WINDOW days AS (PARTITION BY user_id, ticker ORDER BY day RANGE UNBOUNDED PRECEDING)
