SELECT count(*) AS call_count,
       round(avg(latency_ms) FILTER (success))::BIGINT AS avg_latency_ms,
       round(1000 * count(*) FILTER (success) / nullif(count(*), 0)) / 10 AS success_rate_pct
FROM model_calls
WHERE called_at > TIMESTAMPTZ '2025-03-12 17:00:00+00'
