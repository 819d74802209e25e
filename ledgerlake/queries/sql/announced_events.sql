SELECT kind, symbol AS ticker, try_strptime(date[:19], '%Y-%m-%d %H:%M:%S')::DATE AS ex_date,
       last(stated ORDER BY download_id, stated)::DECIMAL(18, 4) AS amount
FROM (
    SELECT download_id, symbol, date, dividends, stock_splits FROM corporate_actions
    UNION ALL SELECT download_id, symbol, date, dividends, stock_splits FROM price_feed
) UNPIVOT (stated FOR kind IN (dividends, stock_splits))
WHERE regexp_full_match(date, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d([+-]\d\d:\d\d)?')
  AND ex_date IS NOT NULL AND stated >= 0 AND stated::VARCHAR <> 'nan'
GROUP BY ALL
HAVING amount > 0
