-- uses: running_positions
SELECT user_id, ticker, transaction_date, cumulative_shares FROM running_positions
