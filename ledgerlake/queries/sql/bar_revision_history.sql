-- uses: valid_bars
WITH kept AS (
    FROM valid_bars
    QUALIFY row_number() OVER (PARTITION BY ticker, price_date, consumed_at ORDER BY close_price DESC, volume DESC) = 1
), changed AS (
    FROM kept
    WINDOW arrivals AS (PARTITION BY ticker, price_date ORDER BY consumed_at)
    QUALIFY close_price IS DISTINCT FROM lag(close_price) OVER arrivals OR volume IS DISTINCT FROM lag(volume) OVER arrivals
)
SELECT ticker, price_date, row_number() OVER versions AS version_no, close_price, volume, consumed_at AS valid_from,
       lead(consumed_at) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM changed
WINDOW versions AS (PARTITION BY ticker, price_date ORDER BY consumed_at)
