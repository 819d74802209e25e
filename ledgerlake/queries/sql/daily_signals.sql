-- uses: daily_closes
SELECT *, CASE sign(cents * count(*) OVER recent - sum(cents) OVER recent)
              WHEN -1 THEN 'BUY' WHEN 1 THEN 'SELL' ELSE 'HOLD' END AS signal
FROM daily_closes
WINDOW recent AS (PARTITION BY ticker ORDER BY price_date ROWS 49 PRECEDING)
