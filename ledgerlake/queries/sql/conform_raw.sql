-- uses: union_feeds
SELECT date, ticker, COLUMNS('open|high|low|close')::VARCHAR::DECIMAL(10, 2), volume
FROM union_feeds
WHERE length(ticker) <= 10 AND greatest(abs(open), abs(high), abs(low), abs(close), 0) < 99999999.995
