-- uses: valid_trades
SELECT ['month_ticker', 'month', 'ticker', 'all'][grouping(month_start, ticker) + 1] AS grain, month_start, ticker,
       count(*) AS trade_count, count(DISTINCT user_id) AS active_users,
       coalesce(sum(value) FILTER (side = 1), 0) AS bought, coalesce(sum(value) FILTER (side = -1), 0) AS sold
FROM (SELECT *, date_trunc('month', day)::DATE AS month_start FROM valid_trades)
GROUP BY CUBE (month_start, ticker)
HAVING trade_count > 0
