-- uses: charges
WITH dates AS (
    SELECT DISTINCT * EXCLUDE (event_time), event_time::DATE AS day FROM charges WHERE cents > 0
), gaps AS (
    SELECT *, day - lag(day) OVER (
               PARTITION BY user_id, card_no, merchant_name, cents ORDER BY day) AS gap
    FROM dates
), runs AS (
    SELECT *, count(*) FILTER (gap NOT BETWEEN 27 AND 33) OVER (
               PARTITION BY user_id, card_no, merchant_name, cents ORDER BY day) AS run
    FROM gaps
)
SELECT user_id, card_no, merchant_name, cents, min(day) AS first_date, max(day) AS last_date,
       count(*) AS charges
FROM runs GROUP BY user_id, card_no, merchant_name, cents, run HAVING count(*) >= 3
