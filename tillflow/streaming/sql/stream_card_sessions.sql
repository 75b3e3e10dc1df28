-- uses: messages
WITH gaps AS (
    SELECT *, event_time - lag(event_time)
                  OVER (PARTITION BY user_id, card_no ORDER BY event_time) AS gap
    FROM messages WHERE has_card AND sent_at <= event_time + INTERVAL 24 HOUR
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY user_id, card_no ORDER BY event_time) AS session
    FROM gaps
)
SELECT user_id, card_no, min(event_time) AS first_time, max(event_time) AS last_time,
       count(*) AS txn_count, coalesce(sum(cents), 0)::BIGINT AS net_cents
FROM numbered GROUP BY user_id, card_no, session
