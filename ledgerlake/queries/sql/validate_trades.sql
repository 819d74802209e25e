SELECT 'transactions' AS dataset, split_part(name, ' ', 1) AS check_name, split_part(name, ' ', 2) AS column_name,
       observed::BIGINT AS observed, if(check_name = 'row_count', observed BETWEEN 2000 AND 5000, observed = 0) AS success
FROM (
    SELECT count(*) AS "row_count table",
           0 * count(COLUMNS('^(date|user_id|ticker|shares|price|action|value)$')) AS "column_exists \1",
           count(*) - count(COLUMNS('^(date|user_id|ticker|action)$')) AS "not_null \1",
           count(ticker) FILTER (ticker NOT IN (FROM watchlist)) AS "accepted_values ticker",
           count(*) FILTER (action NOT IN ('BUY', 'SELL')) AS "accepted_values action",
           count(nullif(COLUMNS('^(shares|price|value)$') > 0, true)) AS "between \1"
    FROM raw_trades
) UNPIVOT (observed FOR name IN (COLUMNS(*)))
