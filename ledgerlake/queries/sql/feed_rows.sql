-- NaN is recognized by its text: Parquet statistics leave it out, and DuckDB trusts them over isnan.
SELECT download_id, date AS date_text,
       if(regexp_full_match(date, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d([+-]\d\d:\d\d)?'),
          try_strptime(date[:19], '%Y-%m-%d %H:%M:%S'), NULL) AS date,
       symbol AS ticker, nullif(COLUMNS('open|high|low|close')::VARCHAR, 'nan')::DOUBLE, volume,
       dividends, stock_splits
FROM price_feed
