-- uses: landed
SELECT event_time::DATE AS txn_date, coalesce(merchant_name, '') AS merchant_name,
       count(*) AS txn_count, sum(vnd) AS total_vnd,
       count(DISTINCT date_trunc('quarter', landed_at))::INT AS loads,
       max(landed_at) AS last_landed_at
FROM landed WHERE event_time IS NOT NULL GROUP BY 1, 2
