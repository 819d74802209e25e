-- uses: union_feeds
SELECT *
FROM union_feeds
QUALIFY bool_and(coalesce(
    date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND volume IS NOT NULL AND close > 0, false
)) OVER (PARTITION BY download_id)
