-- uses: daily_closes
SELECT ticker, price_date, close_price,
       list_reduce(history, lambda ema, x: 2 / 13 * x + (1 - 2 / 13) * ema) AS ema_12,
       list_reduce(history, lambda ema, x: 2 / 27 * x + (1 - 2 / 27) * ema) AS ema_26,
       round(ema_12 - ema_26, 6) AS spread
FROM (SELECT *, list(close_price::DOUBLE) OVER (PARTITION BY ticker ORDER BY price_date) AS history FROM daily_closes)
