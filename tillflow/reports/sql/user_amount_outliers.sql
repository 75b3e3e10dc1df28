-- uses: transactions
WITH purchases AS (
    SELECT user_id, card_no, event_time, merchant_name, cents,
           median(cents) OVER (PARTITION BY user_id) AS median_cents
    FROM transactions WHERE user_id <> '' AND event_time IS NOT NULL AND cents > 0
    QUALIFY count(*) OVER (PARTITION BY user_id) >= 20
)
SELECT *, median(abs(cents - median_cents)) OVER (PARTITION BY user_id) AS spread_cents
FROM purchases QUALIFY spread_cents > 0 AND cents > median_cents + 10 * spread_cents
