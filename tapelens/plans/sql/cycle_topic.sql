-- uses: publish_quotes
SELECT row_number() OVER (ORDER BY cycle_at, poll_id) AS message_id,
       cycle_at + INTERVAL 60 SECONDS AS received_at, quote.symbol AS message_key, payload
FROM publish_quotes AS quote JOIN quote_polls USING (poll_id)
