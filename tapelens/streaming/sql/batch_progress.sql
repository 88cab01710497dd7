-- uses: decoded_messages
WITH cut AS (
    SELECT *, date_trunc('minute', fetched_at) + INTERVAL 2 MINUTES AS closes_at,
           ((row_number() OVER (ORDER BY received_at, message_id) - 1)
               // ceil(count(*) OVER () / 10)::BIGINT + 1)::INT AS batch_number,
           CASE WHEN reason IS NOT NULL THEN 'reject' WHEN sector IS NULL THEN 'no_sector'
                WHEN received_at >= closes_at THEN 'late' ELSE 'timely' END AS fate
    FROM decoded_messages
),
copies AS (
    SELECT *, row_number() OVER (
        PARTITION BY fate, symbol, fetched_at ORDER BY received_at, message_id) AS copy_number
    FROM cut
),
batches AS (
    SELECT batch_number, count(*) AS message_count,
           count(*) FILTER (fate = 'reject') AS reject_count,
           count(*) FILTER (fate = 'no_sector') AS no_sector_count,
           count(*) FILTER (fate = 'late') AS late_count,
           count(*) FILTER (fate = 'timely' AND copy_number > 1) AS resent_count,
           count(*) FILTER (fate = 'timely' AND copy_number = 1) AS accepted_count,
           max(received_at) AS arrived_through
    FROM copies
    GROUP BY batch_number
),
polls_so_far AS (
    SELECT batches.batch_number, symbol, closes_at, close_price,
           closes_at <= arrived_through AS is_closed
    FROM batches JOIN cut ON cut.batch_number <= batches.batch_number AND fate = 'timely'
    QUALIFY message_id = min(message_id) OVER (PARTITION BY batches.batch_number, symbol, fetched_at)
),
bars_so_far AS (
    SELECT batch_number, count(DISTINCT (symbol, closes_at)) FILTER (is_closed) AS closed_bars,
           count(DISTINCT (symbol, closes_at)) FILTER (NOT is_closed) AS open_bars
    FROM polls_so_far
    WHERE close_price IS NOT NULL
    GROUP BY batch_number
)
SELECT batches.*,
       (sum(message_count) OVER (ORDER BY batch_number DESC) - message_count)::BIGINT
           AS waiting_messages,
       coalesce(closed_bars, 0) AS closed_bars, coalesce(open_bars, 0) AS open_bars
FROM batches LEFT JOIN bars_so_far USING (batch_number)
