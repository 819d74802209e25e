-- uses: table_row_counts, data_freshness, ticker_presence, price_anomalies, top_users, incomplete_days, trade_summary
SELECT *, alert_rows = 0 AS healthy
FROM (
    SELECT 'table_row_counts', count(*), count(*) FILTER (row_count = 0) FROM table_row_counts
    UNION ALL SELECT 'data_freshness', count(*), count(*) FILTER (days_since_update > 2) FROM data_freshness
    UNION ALL SELECT 'ticker_presence', count(*), count(*) FILTER (status LIKE 'MISSING%') FROM ticker_presence
    UNION ALL SELECT 'price_anomalies', count(*), count(*) FROM price_anomalies
    UNION ALL SELECT 'top_users', count(*), 0 FROM top_users
    UNION ALL SELECT 'incomplete_days', count(*), count(*) FROM incomplete_days
    UNION ALL SELECT 'trade_summary', count(*), 0 FROM trade_summary
) monitors (monitor, result_rows, alert_rows)
