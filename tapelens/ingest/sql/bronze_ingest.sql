-- uses: decoded_messages
SELECT * EXCLUDE (message_key, payload, reason) FROM decoded_messages WHERE reason IS NULL
