-- uses: daily_closes
SELECT ticker, * EXCLUDE (ticker, cents) FROM daily_closes
