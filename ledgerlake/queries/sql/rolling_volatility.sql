-- uses: daily_returns
SELECT *, if(count(daily_return) OVER recent = 20, stddev_samp(daily_return) OVER recent * sqrt(252), NULL) AS volatility
FROM daily_returns
WINDOW recent AS (PARTITION BY ticker ORDER BY price_date ROWS 19 PRECEDING)
