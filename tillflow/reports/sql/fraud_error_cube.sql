-- uses: transactions
WITH facts AS (
    SELECT channel AS c, lower(trim(coalesce(mcc, ''), e' \t\r\n')) AS m,
           (hour(event_time) // 2 * 2)::INT AS h, (isodow(event_time) >= 6)::INT AS w, fraud, failed
    FROM transactions WHERE event_time IS NOT NULL
)
SELECT coalesce(c, 'ALL') AS channel, coalesce(m, 'ALL') AS mcc, coalesce(h, -1) AS hour_band,
       coalesce(w, -1) AS is_weekend, count(*) AS txn_count, count(*) FILTER (fraud) AS fraud_count,
       count(*) FILTER (failed) AS error_count, fraud_count / txn_count AS fraud_rate,
       error_count / txn_count AS error_rate
FROM facts GROUP BY CUBE (c, m, h, w) HAVING count(*) > 0
