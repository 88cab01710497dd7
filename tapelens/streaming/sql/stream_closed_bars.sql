-- uses: closed_bars
SELECT * EXCLUDE (last_received_at) FROM closed_bars
