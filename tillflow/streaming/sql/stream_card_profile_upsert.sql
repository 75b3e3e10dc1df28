-- uses: messages
SELECT user_id, card_no, count(*) AS txn_count, count(*) FILTER (fraud) AS fraud_count,
       coalesce(sum(cents), 0)::BIGINT AS net_cents, min(event_time) AS first_time,
       max(event_time) AS last_time,
       last(merchant_name ORDER BY event_time, partition_no, msg_offset) AS last_merchant
FROM messages WHERE has_card AND event_time IS NOT NULL GROUP BY user_id, card_no
