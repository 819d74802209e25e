-- uses: valid_bars
WITH latest AS (
    FROM valid_bars
    QUALIFY row_number() OVER (PARTITION BY ticker, price_date ORDER BY consumed_at DESC, close_price DESC, volume DESC) = 1
)
SELECT ticker, price_date, volume
FROM latest
WHERE volume > 0
QUALIFY price_date > min(price_date) OVER (PARTITION BY ticker) AND price_date >= '2024-10-01'
