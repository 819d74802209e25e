-- uses: valid_bars
SELECT *, (close_price * 100)::BIGINT AS cents
FROM valid_bars
QUALIFY row_number() OVER (
    PARTITION BY ticker, price_date
    ORDER BY consumed_at DESC, close_price DESC, open_price DESC, high_price DESC, low_price DESC, volume DESC
) = 1
