-- uses: valid_bars
SELECT * EXCLUDE (consumed_at) FROM valid_bars QUALIFY dense_rank() OVER (ORDER BY price_date DESC) <= 50
