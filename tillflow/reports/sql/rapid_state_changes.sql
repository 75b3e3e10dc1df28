-- uses: transactions
WITH sightings AS (
    SELECT DISTINCT user_id, card_no, event_time,
           upper(trim(merchant_state, e' \t\r\n')) AS to_state
    FROM transactions WHERE has_card AND event_time IS NOT NULL AND to_state <> ''
)
SELECT *, lag(to_state) OVER w AS from_state,
       try_cast(date_diff('minute', lag(event_time) OVER w, event_time) AS INT) AS gap_minutes
FROM sightings WINDOW w AS (PARTITION BY user_id, card_no ORDER BY event_time, to_state)
QUALIFY from_state <> to_state AND gap_minutes <= 60
