-- uses: feed_rows
SELECT * EXCLUDE (date_text, dividends, stock_splits)
FROM feed_rows
WINDOW feed AS (PARTITION BY download_id, ticker)
QUALIFY count(date) OVER feed = count(date_text) OVER feed
