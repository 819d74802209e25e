SELECT date, nullif(ticker, '') AS ticker, open, high, low, close, volume FROM raw_prices
