-- uses: bronze_ingest
SELECT *, date_trunc('minute', fetched_at) AS bar_time FROM bronze_ingest WHERE sector IS NOT NULL
