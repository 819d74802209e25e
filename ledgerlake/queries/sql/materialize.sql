-- uses: refresh_marts_full
SELECT * FROM refresh_marts_full
