-- uses: bronze_ingest
SELECT symbol, count(*) AS quote_count,
       count(DISTINCT batch_at) AS bronze_writes,
       count(DISTINCT batch_at) FILTER (sector IS NOT NULL) AS silver_writes,
       max(batch_at) AS last_batch_at
FROM (SELECT *, date_trunc('minute', received_at) AS batch_at FROM bronze_ingest)
GROUP BY symbol
