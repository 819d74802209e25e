-- uses: daily_returns
SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 9) DESC, peer) AS place, peer,
       common_days, correlation
FROM (
    SELECT a.ticker, b.ticker AS peer, count(*) AS common_days, corr(a.daily_return, b.daily_return) AS correlation
    FROM daily_returns a
    JOIN daily_returns b USING (price_date)
    WHERE a.ticker <> b.ticker AND a.daily_return IS NOT NULL AND b.daily_return IS NOT NULL
    GROUP BY a.ticker, b.ticker
    HAVING common_days >= 100 AND min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return)
)
QUALIFY place <= 5
