-- uses: valid_bars
SELECT price_date, ticker, close_price, ((total * 20000)::HUGEINT + n) // (2 * n) * 0.0001 AS moving_avg,
       CASE sign(close_price * n - total) WHEN -1 THEN 'BUY' WHEN 1 THEN 'SELL' ELSE 'HOLD' END AS signal
FROM (
    SELECT *, sum(close_price) OVER recent AS total, count(*) OVER recent AS n
    FROM valid_bars
    WINDOW recent AS (PARTITION BY ticker ORDER BY price_date, close_price ROWS 49 PRECEDING)
)
