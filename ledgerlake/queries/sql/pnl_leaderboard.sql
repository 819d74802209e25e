-- uses: valid_trades, latest_closes
SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY total_pnl DESC, user_id) AS place, user_id,
       shares_held, total_pnl
FROM (
    SELECT ticker, user_id, sum(side * shares)::BIGINT AS shares_held,
           sum(side * (shares * close_price - coalesce(value, 0))) AS total_pnl
    FROM valid_trades
    JOIN latest_closes USING (ticker)
    GROUP BY ALL
)
WHERE shares_held >= 0
QUALIFY place <= 5
