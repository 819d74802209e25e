-- uses: valid_trades, daily_closes
SELECT f.*, price_date, close_price
FROM (
    SELECT ticker, day AS trade_day, count(DISTINCT user_id) AS traders, sum(shares)::BIGINT AS traded_shares,
           sum(side * shares)::BIGINT AS net_shares, sum(shares * price)::DOUBLE / sum(shares) AS vwap
    FROM valid_trades
    WHERE side IS NOT NULL
    GROUP BY ALL
) f
ASOF LEFT JOIN daily_closes c ON c.ticker = f.ticker AND trade_day >= price_date
