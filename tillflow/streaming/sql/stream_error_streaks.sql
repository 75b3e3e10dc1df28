-- uses: messages
WITH numbered AS (
    SELECT *, count(*) FILTER (NOT failed)
                  OVER (PARTITION BY partition_no, user_id, card_no ORDER BY msg_offset) AS streak
    FROM messages WHERE has_card
)
SELECT partition_no, list(msg_offset ORDER BY msg_offset)[3] AS alert_offset, user_id, card_no,
       min(msg_offset) AS first_offset, list(sent_at ORDER BY msg_offset)[3] AS alert_at
FROM numbered WHERE failed GROUP BY partition_no, user_id, card_no, streak HAVING count(*) >= 3
