-- uses: live_results
-- given: timely_quotes = sector_quotes
SELECT * FROM live_results
