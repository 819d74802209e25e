-- uses: daily_closes
SELECT price_date, count(*) AS tickers_loaded, 'INCOMPLETE ✗' AS status
FROM daily_closes
GROUP BY price_date
HAVING tickers_loaded < 5
ORDER BY price_date DESC
LIMIT 20
