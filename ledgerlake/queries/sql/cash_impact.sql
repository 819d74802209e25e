-- uses: stage_trades
SELECT transaction_date, user_id, ticker, transaction_type, cash_impact FROM stage_trades
