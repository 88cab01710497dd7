-- uses: decoded_messages
SELECT batch_at, count(*) AS message_count,
       count(*) - count(reason) AS quote_count,
       count(reason) AS reject_count,
       count(DISTINCT symbol) FILTER (reason IS NULL) AS bronze_symbols,
       count(DISTINCT symbol) FILTER (reason IS NULL AND sector IS NOT NULL) AS silver_symbols,
       count(DISTINCT (symbol, sector, date_trunc('minute', fetched_at)))
           FILTER (reason IS NULL AND sector IS NOT NULL) AS bars_touched,
       (sum(count(*)) OVER (ORDER BY batch_at))::BIGINT AS messages_total
FROM (SELECT *, date_trunc('minute', received_at) AS batch_at FROM decoded_messages)
GROUP BY batch_at
