SELECT date::DATE AS price_date, ticker, open AS open_price, high AS high_price, low AS low_price,
       close AS close_price, volume, consumed_at
FROM raw_prices
WHERE date IS NOT NULL AND ticker IS NOT NULL AND close > 0
