-- uses: landed
WITH placed AS (
    SELECT *, date_trunc('month', event_time)::DATE AS month_start,
           100 * count(*) OVER (PARTITION BY month_start ORDER BY vnd)
               >= 99 * count(*) OVER (PARTITION BY month_start) AS high
    FROM landed WHERE event_time IS NOT NULL AND vnd > 0
)
SELECT month_start, user_id, card_no, event_time, merchant_name, merchant_city, amount_vnd,
       min(vnd) FILTER (high) OVER (PARTITION BY month_start) AS threshold_vnd
FROM placed QUALIFY amount_vnd > threshold_vnd
