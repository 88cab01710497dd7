SELECT * FROM quote_messages
