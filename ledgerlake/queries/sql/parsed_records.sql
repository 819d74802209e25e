-- uses: csv_rows, topic_messages, record_fields
WITH cells AS (
    SELECT r.dataset, r.file_name, NULL AS partition_no, r.line_no AS position, name, place,
           if(len(r.fields) = len(h.fields), NULL, 'malformed') AS problem,
           nullif(r.fields[list_position(h.fields, name)], '') AS text
    FROM csv_rows r
    LEFT JOIN (FROM csv_rows WHERE line_no = 1) h USING (dataset, file_name)
    JOIN record_fields USING (dataset)
    WHERE r.line_no <> 1 AND r.line_text <> ''
    UNION ALL
    SELECT dataset, NULL, partition_no, msg_offset, name, place, problem,
           list_reverse(object ->> '$.*')[list_position(list_reverse(json_keys(object)), name)]
    FROM (SELECT *, if(problem IS NULL, payload, '{}') AS object FROM topic_messages)
    JOIN record_fields USING (dataset)
), typed AS (
    SELECT *, name NOT IN ('date', 'user_id', 'ticker', 'action') AS is_numeric,
           if(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(text AS DECIMAL(38, 18)), NULL) AS number,
           CASE WHEN name = 'date' THEN
                    if(regexp_full_match(text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?'),
                       try_cast(text[:19] AS TIMESTAMP)::VARCHAR, NULL)
                WHEN name IN ('shares', 'volume') THEN try_cast(trunc(number) AS BIGINT)::VARCHAR
                WHEN name = 'value' THEN try_cast(round(number, 2) AS DECIMAL(15, 2))::VARCHAR
                WHEN is_numeric THEN try_cast(round(number, 2) AS DECIMAL(10, 2))::VARCHAR
                WHEN length(text) <= if(name = 'user_id', 20, 10) THEN text END AS cell
    FROM cells
), records AS (
    SELECT dataset, file_name, partition_no, position, problem, map(list(name), list(cell)) AS cells,
           arg_min(name, place) FILTER (text IS NOT NULL AND cell IS NULL AND NOT (is_numeric AND text = 'NaN')) AS field_name
    FROM typed
    GROUP BY dataset, file_name, partition_no, position, problem
)
SELECT * EXCLUDE (cells, problem), coalesce(problem, if(field_name IS NULL, NULL, 'bad_field')) AS reason,
       cells['date']::TIMESTAMP AS date, cells['user_id'] AS user_id, cells['ticker'] AS ticker, cells['action'] AS action,
       cells['open']::DECIMAL(10, 2) AS open, cells['high']::DECIMAL(10, 2) AS high, cells['low']::DECIMAL(10, 2) AS low,
       cells['close']::DECIMAL(10, 2) AS close, cells['price']::DECIMAL(10, 2) AS price,
       cells['value']::DECIMAL(15, 2) AS value, cells['shares']::BIGINT AS shares, cells['volume']::BIGINT AS volume
FROM records
