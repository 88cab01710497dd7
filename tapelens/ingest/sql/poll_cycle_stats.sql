-- uses: completed_polls
SELECT cycle_at, count(*) AS poll_count, count(last_bar) AS published_count,
       count(DISTINCT symbol) FILTER (last_bar IS NOT NULL) AS symbols_published,
       (SELECT count(*) FROM watchlist
        WHERE symbol NOT IN (SELECT symbol FROM completed_polls AS p
                             WHERE p.cycle_at = c.cycle_at AND p.last_bar IS NOT NULL)
       ) AS symbols_missed,
       epoch(max(fetched_at) - cycle_at) AS duration_seconds,
       duration_seconds > 60 AS overran
FROM completed_polls AS c
GROUP BY cycle_at
