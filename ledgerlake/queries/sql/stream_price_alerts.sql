-- uses: valid_bars
WITH advancing AS (
    FROM valid_bars
    QUALIFY coalesce(price_date > max(price_date) OVER (
        PARTITION BY ticker ORDER BY consumed_at, price_date, close_price DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT ticker, price_date, close_price, prev_close,
       sign(close_price - prev_close)
           * ((abs(close_price - prev_close) * 2000000::BIGINT + prev_close * 100)::HUGEINT // (prev_close * 200)::HUGEINT)
           * 0.01 AS pct_change,
       consumed_at
FROM (SELECT *, lag(close_price) OVER (PARTITION BY ticker ORDER BY price_date) AS prev_close FROM advancing)
WHERE abs(pct_change) > 20
