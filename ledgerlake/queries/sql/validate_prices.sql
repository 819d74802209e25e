SELECT 'stock_prices' AS dataset, split_part(name, ' ', 1) AS check_name, split_part(name, ' ', 2) AS column_name,
       observed::BIGINT AS observed, if(check_name = 'row_count', observed BETWEEN 2000 AND 4000, observed = 0) AS success
FROM (
    SELECT count(*) AS "row_count table",
           0 * count(COLUMNS('^(date|ticker|open|high|low|close|volume)$')) AS "column_exists \1",
           count(*) - count(COLUMNS('^(date|ticker|close|volume)$')) AS "not_null \1",
           count(ticker) FILTER (ticker NOT IN (FROM watchlist)) AS "accepted_values ticker",
           count(nullif(COLUMNS('^(open|high|low|close)$') BETWEEN 0.01 AND 100000, true)) AS "between \1",
           count(*) FILTER (volume < 0) AS "between volume"
    FROM raw_prices
) UNPIVOT (observed FOR name IN (COLUMNS(*)))
