-- uses: daily_closes
WITH troughs AS (
    SELECT *
    FROM (SELECT *, max(cents) OVER (PARTITION BY ticker ORDER BY price_date) AS peak FROM daily_closes)
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY cents / peak, price_date) = 1
)
SELECT t.ticker, 1 - t.cents / t.peak AS max_drawdown, min(c.price_date) FILTER (c.cents = t.peak) AS peak_date,
       if(t.cents < t.peak, t.price_date, NULL) AS trough_date,
       min(c.price_date) FILTER (c.price_date > t.price_date AND c.cents >= t.peak) AS recovery_date
FROM troughs t
LEFT JOIN daily_closes c ON c.ticker = t.ticker AND t.cents < t.peak
GROUP BY ALL
