SELECT count(*) AS row_count, count(DISTINCT ticker) AS ticker_count,
       coalesce(string_agg(DISTINCT ticker, ',' ORDER BY ticker), '') AS tickers,
       min(date)::DATE AS first_date, max(date)::DATE AS last_date,
       7 * count(*) - count(date) - count(ticker) - count(open) - count(high) - count(low) - count(close) - count(volume)
           AS null_cells,
       count(*) - count(DISTINCT (date, ticker, open, high, low, close, volume)) AS duplicate_rows
FROM raw_prices
