-- uses: feed_rows
SELECT * EXCLUDE (date_text, dividends, stock_splits) FROM feed_rows
