-- uses: refresh_marts_full
SELECT table_name, row_count FROM refresh_marts_full WHERE table_name <> 'fct_user_pnl'
