SELECT dataset, unnest(names) AS name, unnest(range(7)) AS place
FROM (VALUES
    ('stock_prices', ['date', 'ticker', 'open', 'high', 'low', 'close', 'volume']),
    ('transactions', ['date', 'user_id', 'ticker', 'shares', 'price', 'action', 'value'])
) layouts (dataset, names)
