-- uses: valid_trades
SELECT ticker, date_trunc('hour', date) AS window_start, count(*) AS trade_count,
       sum(if(side = 1, shares, 0))::BIGINT AS bought_shares, sum(if(side = -1, shares, 0))::BIGINT AS sold_shares,
       min(price) AS low_price, max(price) AS high_price
FROM valid_trades
WHERE consumed_at <= date + INTERVAL 48 HOURS
GROUP BY ALL
