-- uses: messages
SELECT partition_no, msg_offset, user_id, card_no, cents, event_time AS failed_time,
       (SELECT min(s.event_time) FROM messages s
        WHERE NOT s.failed AND s.user_id = f.user_id AND s.card_no = f.card_no
          AND s.merchant_name = f.merchant_name AND s.cents = f.cents
          AND s.event_time BETWEEN f.event_time AND f.event_time + INTERVAL 10 MINUTE) AS retry_time
FROM messages f
WHERE failed AND has_card AND merchant_name <> '' AND cents IS NOT NULL AND event_time IS NOT NULL
