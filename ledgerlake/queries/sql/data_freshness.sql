-- uses: valid_bars
SELECT ticker, max(price_date) AS latest_date, DATE '2025-03-02' - latest_date AS days_since_update,
       if(days_since_update > 2, 'STALE ⚠', 'FRESH ✓') AS freshness_status
FROM valid_bars
GROUP BY ticker
