-- uses: daily_closes
SELECT ticker, date_trunc('month', price_date)::DATE AS month_start, first(open_price ORDER BY price_date) AS open_price,
       max(high_price) AS high_price, min(low_price) AS low_price, last(close_price ORDER BY price_date) AS close_price,
       sum(volume)::BIGINT AS volume, count(*) AS trading_days
FROM daily_closes
GROUP BY ALL
