-- uses: missing_header_columns, reload_prices as raw_prices, reload_trades as raw_trades, validate_prices, validate_trades
SELECT dataset, check_name, column_name, coalesce(files, observed) AS observed, success AND files IS NULL AS success
FROM (FROM validate_prices UNION ALL FROM validate_trades)
LEFT JOIN (
    SELECT dataset, 'column_exists' AS check_name, name AS column_name, count(*) AS files
    FROM missing_header_columns
    WHERE missing
    GROUP BY ALL
) USING (dataset, check_name, column_name)
