-- uses: valid_trades
SELECT action AS transaction_type, count(*) AS trade_count, sum(value) AS total_value,
       sign(total_value) * (((abs(total_value) * 200)::HUGEINT + count(value)) // (2 * count(value))) * 0.01
           AS avg_trade_value,
       (sum(shares) * 200 + trade_count) // (2 * trade_count) * 0.01 AS avg_shares
FROM valid_trades
GROUP BY action
