-- uses: landed
WITH totals AS (
    SELECT city, date_trunc('month', event_time)::DATE AS month_start, merchant_name,
           count(*) AS txn_count, sum(vnd) AS total_vnd
    FROM landed WHERE event_time IS NOT NULL AND merchant_name <> '' GROUP BY ALL
)
SELECT city, month_start,
       (row_number() OVER (PARTITION BY city, month_start
                           ORDER BY total_vnd DESC, merchant_name))::INT AS place,
       merchant_name, txn_count, total_vnd,
       total_vnd / nullif(sum(total_vnd) OVER (PARTITION BY city, month_start), 0) AS city_share
FROM totals QUALIFY place <= 5
