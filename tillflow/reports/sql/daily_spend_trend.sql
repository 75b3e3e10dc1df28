-- uses: landed
WITH days AS (
    SELECT city, event_time::DATE AS txn_date, count(*) AS n, sum(vnd) AS vnd
    FROM landed WHERE event_time IS NOT NULL GROUP BY 1, 2
), calendar AS (
    SELECT city, unnest(generate_series(min(txn_date), max(txn_date), INTERVAL 1 DAY))::DATE
                     AS txn_date
    FROM days GROUP BY city
), series AS (
    SELECT city, txn_date, coalesce(n, 0) AS txn_count, coalesce(vnd, 0) AS total_vnd
    FROM calendar LEFT JOIN days USING (city, txn_date)
)
SELECT *, avg(total_vnd) OVER (PARTITION BY city ORDER BY txn_date ROWS 6 PRECEDING) AS avg_7d_vnd,
       sum(total_vnd) OVER (PARTITION BY city, date_trunc('month', txn_date) ORDER BY txn_date)
           AS month_to_date_vnd,
       lag(total_vnd, 7) OVER (PARTITION BY city ORDER BY txn_date) AS week_ago_vnd
FROM series
