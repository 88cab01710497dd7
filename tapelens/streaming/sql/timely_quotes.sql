-- uses: sector_quotes
SELECT * FROM sector_quotes WHERE received_at < bar_time + INTERVAL 2 MINUTES
