-- uses: decoded_messages
WITH cut AS (
    SELECT *, (row_number() OVER (ORDER BY received_at, message_id) - 1)
              // ceil(count(*) OVER () / 3)::BIGINT AS batch_id
    FROM decoded_messages
)
SELECT batch_id, count(*) AS message_count, count(reason) AS reject_count,
       count(*) FILTER (
           reason IS NULL AND received_at >= date_trunc('minute', fetched_at) + INTERVAL 2 MINUTES
       ) AS late_count,
       max(received_at) AS arrived_through
FROM cut
GROUP BY batch_id
