-- uses: messages
SELECT user_id, card_no,
       time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(back) AS window_start,
       count(*) AS txn_count, coalesce(sum(cents), 0)::BIGINT AS net_cents
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM messages)
WHERE has_card AND event_time IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) >= 3
