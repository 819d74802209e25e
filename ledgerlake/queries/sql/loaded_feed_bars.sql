-- uses: feed_export
SELECT date, nullif(ticker, '') AS ticker, COLUMNS('open|high|low|close')::VARCHAR::DECIMAL(10, 2), volume
FROM feed_export
WHERE length(ticker) <= 10 AND greatest(abs(open), abs(high), abs(low), abs(close)) < 99999999.995
