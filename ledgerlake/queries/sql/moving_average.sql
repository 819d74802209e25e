-- uses: ma_signal
SELECT * EXCLUDE (signal) FROM ma_signal
