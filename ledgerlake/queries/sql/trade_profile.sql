SELECT count(*) AS row_count, count(*) FILTER (action = 'BUY') AS buy_count, count(*) FILTER (action = 'SELL') AS sell_count,
       count(DISTINCT user_id) AS user_count, count(DISTINCT ticker) AS ticker_count,
       min(date)::DATE AS first_date, max(date)::DATE AS last_date,
       7 * count(*) - count(date) - count(user_id) - count(ticker) - count(shares) - count(price) - count(action)
           - count(value) AS null_cells,
       count(*) - count(DISTINCT (date, user_id, ticker, shares, price, action, value)) AS duplicate_rows
FROM raw_trades
