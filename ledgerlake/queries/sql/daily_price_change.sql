-- uses: valid_bars
SELECT *, sign(close_price - prev_close)
              * ((abs(close_price - prev_close) * 2000000::BIGINT + prev_close * 100)::HUGEINT // (prev_close * 200)::HUGEINT)
              * 0.01 AS pct_change
FROM (
    SELECT price_date, ticker, close_price,
           lag(close_price) OVER (PARTITION BY ticker ORDER BY price_date, close_price) AS prev_close
    FROM valid_bars
)
