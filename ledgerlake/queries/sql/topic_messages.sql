SELECT *,
       CASE WHEN coalesce(payload, '') = '' THEN 'empty'
            WHEN NOT json_valid(payload) THEN 'not_object'
            WHEN json_type(payload) <> 'OBJECT' THEN 'not_object' END AS problem
FROM (
    SELECT 'stock_prices' AS dataset, 'stock_prices' AS topic, * FROM price_messages
    UNION ALL SELECT 'transactions', 'portfolio_transactions', * FROM trade_messages
)
