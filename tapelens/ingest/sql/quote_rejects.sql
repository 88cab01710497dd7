-- uses: decoded_messages
SELECT message_id, received_at, message_key, payload, reason
FROM decoded_messages
WHERE reason IS NOT NULL
