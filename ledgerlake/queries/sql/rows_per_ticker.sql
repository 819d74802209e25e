SELECT ticker, count(*) AS row_count, count(*) - count(DISTINCT (date, open, high, low, close, volume)) AS duplicate_rows
FROM raw_prices
WHERE ticker IS NOT NULL
GROUP BY ticker
