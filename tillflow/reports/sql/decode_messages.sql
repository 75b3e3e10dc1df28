-- uses: message_fields
SELECT * EXCLUDE (sent_at) FROM message_fields
