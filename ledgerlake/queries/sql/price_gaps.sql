-- uses: daily_closes
WITH weekdays AS (
    SELECT ticker, price_date, lead(price_date) OVER (PARTITION BY ticker ORDER BY price_date) AS next_bar
    FROM daily_closes
    WHERE isodow(price_date) <= 5
)
SELECT ticker, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missing_days
FROM weekdays
JOIN (SELECT DISTINCT price_date AS day FROM weekdays) ON day > price_date AND day < next_bar
GROUP BY ticker, price_date
