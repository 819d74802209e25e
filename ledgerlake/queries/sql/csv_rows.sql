SELECT dataset, file_name, line_no, line_text,
       if(regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)*'),
          list_transform(regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                         lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)),
          NULL) AS fields
FROM (SELECT 'stock_prices' AS dataset, * FROM price_csv UNION ALL SELECT 'transactions', * FROM trade_csv)
