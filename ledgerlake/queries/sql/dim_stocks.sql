-- uses: stage_prices
SELECT ticker, min(price_date) AS first_date, max(price_date) AS last_date, count(*) AS trading_days,
       min(low_price) AS all_time_low, max(high_price) AS all_time_high,
       ((sum(close_price) * 20000)::HUGEINT + count(*)) // (2 * count(*)) * 0.0001 AS avg_close_price,
       (sign(sum(volume)) * ((2 * abs(sum(volume)) + count(volume)) // (2 * count(volume))))::BIGINT AS avg_daily_volume,
       sign(sum(daily_return_pct))
           * (((abs(sum(daily_return_pct)) * 20000)::HUGEINT + count(daily_return_pct)) // (2 * count(daily_return_pct)))
           * 0.0001 AS avg_daily_return_pct
FROM stage_prices
GROUP BY ticker
