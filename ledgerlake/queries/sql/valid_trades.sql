SELECT *, date::DATE AS day, CASE action WHEN 'BUY' THEN 1 WHEN 'SELL' THEN -1 END AS side
FROM raw_trades
WHERE date IS NOT NULL AND user_id IS NOT NULL AND ticker IS NOT NULL AND shares > 0 AND price > 0
