-- uses: end_of_day_positions, valid_bars
SELECT * EXCLUDE (m, c, p, whole, realized, unrealized),
       sign(realized) * sign(whole) * ((2 * abs(realized) + abs(whole)) // (2 * abs(whole))) * 0.01 AS realized_pnl,
       sign(unrealized) * sign(whole) * ((2 * abs(unrealized) + abs(whole)) // (2 * abs(whole))) * 0.01 AS unrealized_pnl
FROM (
    SELECT user_id, e.ticker, price_date AS value_date, cumulative_shares AS shares_held,
           cumulative_cost_basis AS total_cost_basis, cumulative_sell_proceeds AS total_sell_proceeds, close_price,
           shares_held * close_price AS current_market_value,
           current_market_value - total_cost_basis + total_sell_proceeds AS total_pnl,
           (current_market_value * 100)::HUGEINT AS m, (total_cost_basis * 100)::HUGEINT AS c,
           (total_sell_proceeds * 100)::HUGEINT AS p, nullif(m + p, 0) AS whole,
           p * whole - c * p AS realized, m * whole - c * m AS unrealized
    FROM end_of_day_positions e
    JOIN valid_bars b ON b.ticker = e.ticker AND price_date = transaction_date
    WHERE cumulative_shares >= 0
)
