-- uses: daily_returns
SELECT ticker, count(*) AS observations,
       CASE WHEN min(market) = max(market) THEN NULL WHEN min(own) = max(own) THEN 0 ELSE regr_slope(own, market) END AS beta,
       CASE WHEN min(market) < max(market) AND min(own) < max(own) THEN corr(own, market) END AS correlation
FROM (
    SELECT ticker, daily_return AS own, median(daily_return) OVER (PARTITION BY price_date) AS market
    FROM daily_returns
    WHERE daily_return IS NOT NULL
)
GROUP BY ticker
HAVING observations >= 20
