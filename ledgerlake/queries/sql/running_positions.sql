-- uses: valid_trades
SELECT user_id, ticker, day AS transaction_date, action AS transaction_type, shares AS shares_traded,
       value AS trade_value, (sum(side * shares) OVER ledger)::BIGINT AS cumulative_shares,
       sum(if(side = 1, value, 0)) OVER ledger AS cumulative_cost_basis,
       sum(if(side = -1, value, 0)) OVER ledger AS cumulative_sell_proceeds
FROM valid_trades
WINDOW ledger AS (
    PARTITION BY user_id, ticker ORDER BY day, action NULLS FIRST, shares, price, value NULLS FIRST
    ROWS UNBOUNDED PRECEDING
)
