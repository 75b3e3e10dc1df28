-- uses: landed
WITH users AS (
    SELECT user_id, (max(max(event_time::DATE)) OVER () - max(event_time::DATE))::INT AS idle_days,
           count(*) AS txn_count, sum(vnd) AS total_vnd, count(*) OVER () AS n
    FROM landed WHERE event_time IS NOT NULL AND user_id <> '' GROUP BY user_id
)
SELECT * EXCLUDE (n),
       (1 + 5 * (rank() OVER (ORDER BY idle_days DESC) - 1) // n)::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY txn_count) - 1) // n)::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_vnd) - 1) // n)::INT AS value_score
FROM users
