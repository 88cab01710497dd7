-- uses: completed_polls
SELECT symbol, coalesce(any_value(sector), 'Unknown') AS sector,
       count(poll_id) AS poll_count,
       count(last_bar) AS published_count,
       count(poll_id) FILTER (history IS NULL) AS failed_count,
       count(history) FILTER (last_bar IS NULL) AS no_bar_count,
       max(fetched_at) FILTER (last_bar IS NOT NULL) AS last_published_at
FROM watchlist FULL JOIN completed_polls USING (symbol)
GROUP BY symbol
