-- uses: portfolio_rank
SELECT * FROM portfolio_rank ORDER BY rank, user_id LIMIT 5
