-- uses: live_results
-- given: topic = cycle_topic
SELECT * FROM live_results
