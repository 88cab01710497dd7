SELECT date_trunc('minute', received_at) AS window_start,
       window_start + INTERVAL 1 MINUTE AS window_end,
       count(*) AS quotes_per_minute, count(DISTINCT message_key) AS active_keys
FROM quote_messages
GROUP BY window_start
