-- uses: daily_portfolio_value
SELECT *, rank() OVER (PARTITION BY value_date ORDER BY total_portfolio_value DESC) AS rank
FROM daily_portfolio_value
QUALIFY value_date = max(value_date) OVER ()
