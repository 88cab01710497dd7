WITH bars AS (
    SELECT symbol, sector, bar_time, bar_time::DATE AS anomaly_date, volume,
           (close_price * 10000)::BIGINT AS ticks
    FROM silver_bars
    WHERE volume > 0
),
compared AS (
    SELECT *, count(*) OVER period AS sample_bars,
           round(sum(volume) OVER period * 100 / sample_bars) AS mean_cents,
           round(stddev_samp(volume) OVER period * 100) AS spread_cents,
           lag(ticks, 5) OVER (PARTITION BY symbol ORDER BY bar_time) AS base
    FROM bars
    WINDOW period AS (PARTITION BY symbol, hour(bar_time) ORDER BY anomaly_date
                      RANGE BETWEEN INTERVAL 20 DAYS PRECEDING AND CURRENT ROW)
),
flagged AS (
    SELECT symbol, sector, bar_time, anomaly_date, 'volume_spike' AS anomaly_type,
           round((volume * 100 - mean_cents) * 100 / spread_cents) / 100 AS anomaly_score,
           if(anomaly_score > 4, 3, 2) AS severity_score
    FROM compared
    WHERE sample_bars >= 5 AND spread_cents > 0 AND anomaly_score > 2.5
    UNION ALL
    SELECT symbol, sector, bar_time, anomaly_date, 'price_move',
           round(abs(ticks - base) * 100000 / base) / 1000 AS score,
           CASE WHEN score > 5 THEN 3 WHEN score > 3 THEN 2 ELSE 1 END
    FROM compared
    WHERE base > 0 AND abs(ticks - base) * 50 > base
)
SELECT md5(concat_ws('|', symbol, strftime(bar_time, '%Y-%m-%d %H:%M:%S+00'), anomaly_type))
           AS anomaly_id,
       *, ['medium', 'high', 'extreme'][severity_score] AS severity_label
FROM flagged
