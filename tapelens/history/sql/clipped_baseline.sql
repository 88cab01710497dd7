-- uses: baseline_bars
WITH RECURSIVE clipping AS (
    SELECT symbol, bar_hour, 0 AS rounds, count(*) AS all_bars, list(volume) AS kept
    FROM baseline_bars
    GROUP BY symbol, bar_hour
    UNION ALL
    SELECT symbol, bar_hour, rounds + 1, all_bars, [v FOR v IN kept IF v <= cut]
    FROM (SELECT *, list_avg(kept) + 2.5 * list_stddev_samp(kept) AS cut FROM clipping)
    WHERE list_max(kept) > cut
)
SELECT symbol, bar_hour, rounds, len(kept) AS kept_bars, all_bars - len(kept) AS dropped_bars,
       list_avg(kept) AS clipped_avg, list_stddev_samp(kept) AS clipped_stddev,
       list_max(kept) AS max_kept_volume
FROM clipping
QUALIFY rounds = max(rounds) OVER (PARTITION BY symbol, bar_hour)
