-- uses: position_values
SELECT user_id, value_date, sum(position_value) AS total_portfolio_value, count(DISTINCT ticker) AS stocks_held
FROM position_values
GROUP BY ALL
