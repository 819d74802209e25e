-- uses: stream_land_prices as raw_prices, stream_land_trades as raw_trades, user_pnl
SELECT * FROM user_pnl
