-- uses: transactions
WITH payments AS (
    SELECT *, min(event_time) FILTER (fraud) OVER (PARTITION BY user_id, card_no) AS onset
    FROM transactions WHERE has_card AND event_time IS NOT NULL
)
SELECT merchant_name, count(DISTINCT [user_id, card_no]) AS card_count,
       count(DISTINCT [user_id, card_no])
           FILTER (event_time < onset AND event_time >= onset - INTERVAL 30 DAY) AS victim_count,
       victim_count / card_count AS victim_share
FROM payments WHERE NOT fraud AND merchant_name <> ''
GROUP BY merchant_name HAVING victim_count >= 3
