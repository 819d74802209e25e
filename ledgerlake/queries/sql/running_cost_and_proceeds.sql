-- uses: running_positions
SELECT user_id, ticker, transaction_date, cumulative_cost_basis, cumulative_sell_proceeds FROM running_positions
