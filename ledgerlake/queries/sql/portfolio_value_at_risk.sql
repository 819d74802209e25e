-- uses: current_holdings, daily_returns
WITH scenarios AS (
    SELECT DISTINCT price_date AS day FROM daily_returns ORDER BY day DESC LIMIT 250
), exposures AS (
    SELECT user_id, ticker, market_value, unnest((SELECT list(day) FROM scenarios)) AS price_date
    FROM current_holdings
    WHERE market_value IS NOT NULL
), worst AS (
    SELECT user_id, sum(market_value) AS portfolio_value, -sum(market_value * coalesce(daily_return, 0)) AS loss
    FROM exposures
    LEFT JOIN daily_returns USING (ticker, price_date)
    GROUP BY user_id, price_date
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY loss DESC) <= (SELECT ceil(count(*) / 20) FROM scenarios)
)
SELECT user_id, portfolio_value, min(loss) AS var_95, avg(loss) AS expected_shortfall FROM worst GROUP BY ALL
