-- uses: valid_trades
WITH replayed AS (
    SELECT user_id, ticker,
           -- The state is [held, average, realized, unmatched] and a trade is [side, shares, price].
           list_reduce(
               list_prepend([0, 0, 0, 0]::DOUBLE[], list([side, shares, price]::DOUBLE[] ORDER BY date, action, price, shares)),
               lambda s, t: if(
                   t[1] = 1,
                   [s[1] + t[2], (s[1] * s[2] + t[2] * t[3]) / (s[1] + t[2]), s[3], s[4]],
                   [greatest(s[1] - t[2], 0), s[2], s[3] + least(s[1], t[2]) * (t[3] - s[2]), s[4] + greatest(t[2] - s[1], 0)]
               )
           ) AS state
    FROM valid_trades
    WHERE side IS NOT NULL
    GROUP BY user_id, ticker
)
SELECT user_id, ticker, state[1]::BIGINT AS shares_held, if(state[1] > 0, state[2], NULL) AS average_cost,
       round(state[3], 6) AS realized_pnl, state[4]::BIGINT AS unmatched_shares
FROM replayed
