-- uses: charges
WITH gaps AS (
    SELECT *, event_time - lag(event_time) OVER (
               PARTITION BY user_id, card_no, merchant_name, cents ORDER BY event_time) AS gap
    FROM charges WHERE cents > 0
), chains AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 5 MINUTE) OVER (
               PARTITION BY user_id, card_no, merchant_name, cents ORDER BY event_time) AS chain
    FROM gaps
)
SELECT user_id, card_no, merchant_name, cents, min(event_time) AS first_time,
       max(event_time) AS last_time, count(*) AS charges, cents * (count(*) - 1) AS excess_cents
FROM chains GROUP BY user_id, card_no, merchant_name, cents, chain HAVING count(*) > 1
