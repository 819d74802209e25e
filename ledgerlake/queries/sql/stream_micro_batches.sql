-- uses: stream_ingest_all
SELECT * FROM stream_ingest_all WHERE topic = 'portfolio_transactions'
