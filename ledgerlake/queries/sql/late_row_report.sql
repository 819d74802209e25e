-- uses: valid_bars, valid_trades
WITH landed AS (
    SELECT 'transactions' AS dataset, consumed_at::DATE AS landing_day, day FROM valid_trades
    UNION ALL SELECT 'stock_prices', consumed_at::DATE, price_date FROM valid_bars
), marked AS (
    SELECT *, max(day) OVER (
        PARTITION BY dataset ORDER BY landing_day RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    ) AS high_water_day
    FROM landed
)
SELECT dataset, landing_day, high_water_day, count(*) AS landed_rows,
       count(*) FILTER (day <= high_water_day) AS skipped_rows,
       max(high_water_day - day) FILTER (day <= high_water_day) AS max_days_behind
FROM marked
GROUP BY dataset, landing_day, high_water_day
