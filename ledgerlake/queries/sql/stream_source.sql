-- uses: parsed_records
SELECT m.partition_no, msg_offset, sent_at, reason, date, ticker, open, high, low, close, volume
FROM price_messages m
JOIN parsed_records r ON dataset = 'stock_prices' AND r.partition_no = m.partition_no AND position = msg_offset
