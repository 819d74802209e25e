-- uses: daily_closes, announced_events
WITH series AS (
    SELECT ticker, price_date, close_price, lag(price_date) OVER days AS previous_day,
           lag(close_price) OVER days AS previous_close
    FROM daily_closes
    WINDOW days AS (PARTITION BY ticker ORDER BY price_date)
), grown AS (
    SELECT s.ticker, price_date, close_price, coalesce(sum(amount) FILTER (kind = 'dividends'), 0) AS dividend,
           coalesce(product(amount) FILTER (kind = 'stock_splits'), 1) AS split_ratio,
           split_ratio * (close_price + dividend) / previous_close AS growth
    FROM series s
    LEFT JOIN announced_events e ON e.ticker = s.ticker AND ex_date > previous_day AND ex_date <= price_date
    GROUP BY s.ticker, price_date, close_price, previous_close
)
SELECT *, 100 * coalesce(product(growth) OVER (PARTITION BY ticker ORDER BY price_date), 1) AS return_index
FROM grown
