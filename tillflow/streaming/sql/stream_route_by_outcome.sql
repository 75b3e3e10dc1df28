-- uses: messages
SELECT partition_no, msg_offset, sent_at,
       CASE WHEN clean THEN 'clean' WHEN NOT well_formed THEN 'malformed' WHEN fraud THEN 'fraud'
            WHEN is_fraud IS DISTINCT FROM 'No' THEN 'unlabelled'
            WHEN error_text <> '' THEN 'error' ELSE 'incomplete' END AS route
FROM messages
