SELECT * EXCLUDE (consumed_at), min(consumed_at) AS first_consumed_at FROM raw_trades GROUP BY ALL
