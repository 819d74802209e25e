-- uses: valid_bars
SELECT * EXCLUDE (consumed_at, change, base), high_price - low_price AS daily_range,
       sign(change * base) * ((2 * abs(change) * 1000000 + abs(base)) // (2 * abs(base))) * 0.0001 AS daily_return_pct
FROM (
    SELECT *, ((close_price - open_price) * 100)::HUGEINT AS change, nullif(open_price * 100, 0)::HUGEINT AS base
    FROM valid_bars
)
