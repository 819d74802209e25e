-- uses: valid_bars, valid_trades
WITH best AS (
    FROM valid_bars
    QUALIFY row_number() OVER (
        PARTITION BY ticker, price_date ORDER BY consumed_at DESC, close_price DESC, high_price DESC, low_price DESC
    ) = 1
), audited AS (
    SELECT date, user_id, t.ticker, shares, price, value, low_price, high_price, price_date
    FROM valid_trades t
    LEFT JOIN best b ON b.ticker = t.ticker AND price_date = day
)
SELECT * EXCLUDE (price_date)
FROM (
    SELECT 'no_bar' AS issue, * FROM audited WHERE price_date IS NULL
    UNION ALL SELECT 'outside_range', * FROM audited WHERE price < low_price OR price > high_price
    UNION ALL SELECT 'value_mismatch', * FROM audited WHERE value IS NULL OR abs(value - shares * price) * 200 > shares + 1
)
