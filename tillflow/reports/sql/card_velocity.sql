-- uses: transactions
WITH payments AS (
    SELECT user_id, card_no, event_time, coalesce(merchant_name, '') AS merchant_name,
           coalesce(cents, 0) AS cents, epoch_us(event_time) // 60000000 AS t
    FROM transactions WHERE has_card AND event_time IS NOT NULL
)
SELECT * EXCLUDE (t),
       count(*) OVER (card RANGE BETWEEN 60 PRECEDING AND 1 PRECEDING) AS count_1h,
       count(*) OVER (card RANGE BETWEEN 1440 PRECEDING AND 1 PRECEDING) AS count_24h,
       coalesce(sum(cents) OVER (card RANGE BETWEEN 1440 PRECEDING AND 1 PRECEDING), 0)::BIGINT
           AS cents_24h,
       t - max(t) OVER (card RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS idle_minutes,
       rank() OVER (PARTITION BY user_id, card_no, merchant_name ORDER BY t) = 1 AS new_merchant
FROM payments WINDOW card AS (PARTITION BY user_id, card_no ORDER BY t)
