-- uses: current_holdings
WITH RECURSIVE last_day AS (
    SELECT max(day) AS end_day FROM (SELECT day FROM valid_trades UNION ALL SELECT price_date FROM valid_bars)
), finals AS (
    SELECT user_id, coalesce(sum(market_value), 0) AS final_value
    FROM (SELECT DISTINCT user_id FROM valid_trades WHERE side IS NOT NULL)
    LEFT JOIN current_holdings USING (user_id)
    GROUP BY user_id
), flows AS MATERIALIZED (
    SELECT user_id, days / 365 AS years, sum(flow)::DOUBLE AS flow
    FROM (
        SELECT user_id, (FROM last_day) - day AS days, -side * shares * price AS flow FROM valid_trades WHERE side IS NOT NULL
        UNION ALL SELECT user_id, 0, final_value FROM finals
    )
    GROUP BY user_id, days
), search AS (
    SELECT user_id, 0 AS step, 0.01::DOUBLE AS low, 10::DOUBLE AS high, sign(sum(flow * 0.01 ** years)) AS low_sign
    FROM flows
    GROUP BY user_id
    HAVING low_sign * sign(sum(flow * 10 ** years)) < 0
    UNION ALL
    SELECT user_id, step + 1, if(above, (low + high) / 2, low), if(above, high, (low + high) / 2), low_sign
    FROM (
        SELECT search.*, sign(sum(flow * ((low + high) / 2) ** years)) = low_sign AS above
        FROM search
        JOIN flows USING (user_id)
        GROUP BY user_id, step, low, high, low_sign
    )
    WHERE step < 40
)
SELECT user_id, final_value, (low + high) / 2 AS annual_growth
FROM finals
LEFT JOIN (FROM search WHERE step = 40) USING (user_id)
