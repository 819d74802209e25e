-- uses: daily_signals
SELECT ticker, signal, count(*) AS signal_days, count(*) FILTER (growth > 1) AS up_days,
       count(*) FILTER (growth < 1) AS down_days, avg(growth) AS mean_growth
FROM (SELECT *, lead(cents, 5) OVER (PARTITION BY ticker ORDER BY price_date) / cents AS growth FROM daily_signals)
WHERE growth IS NOT NULL
GROUP BY ALL
