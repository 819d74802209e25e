-- uses: reload_trades, stream_land_trades
WITH streamed AS (
    SELECT * EXCLUDE (partition_no, msg_offset) FROM stream_land_trades
)
SELECT date::DATE AS trade_day, count(*) FILTER (route = 'batch') AS batch_rows,
       count(*) FILTER (route = 'stream') AS stream_rows, count(*) FILTER (route = 'both') AS matched_rows,
       batch_rows - matched_rows AS only_batch, stream_rows - matched_rows AS only_stream
FROM (
    SELECT 'batch' AS route, date FROM reload_trades
    UNION ALL SELECT 'stream', date FROM streamed
    UNION ALL SELECT 'both', date FROM (FROM reload_trades INTERSECT ALL FROM streamed)
)
GROUP BY trade_day
