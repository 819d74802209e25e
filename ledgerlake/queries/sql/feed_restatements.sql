-- uses: feed_rows, daily_closes
SELECT ticker, price_date, close_price::DOUBLE AS stored_close, feed_close, feed_close / stored_close AS ratio
FROM (
    SELECT ticker, date::DATE AS price_date, last(close ORDER BY download_id, close) AS feed_close
    FROM feed_rows
    WHERE close > 0 AND isfinite(close)
    GROUP BY ALL
)
JOIN daily_closes USING (ticker, price_date)
WHERE abs(feed_close - stored_close) > 0.006
