-- uses: valid_bars
SELECT ticker, if(ticker IN (SELECT ticker FROM valid_bars), 'PRESENT ✓', 'MISSING ✗') AS status FROM watchlist
