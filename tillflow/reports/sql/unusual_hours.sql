-- uses: landed
WITH calendar AS (
    SELECT unnest(generate_series(date_trunc('hour', min(event_time)), max(event_time),
                                  INTERVAL 1 HOUR)) AS hour_start
    FROM landed
), hours AS (
    SELECT hour_start, count(event_time) AS txn_count
    FROM calendar LEFT JOIN landed ON hour_start = date_trunc('hour', event_time) GROUP BY 1
)
SELECT *, avg(txn_count) OVER peers AS usual_count,
       (txn_count - usual_count) / nullif(stddev_pop(txn_count) OVER peers, 0) AS z_score
FROM hours WINDOW peers AS (PARTITION BY isodow(hour_start), hour(hour_start))
QUALIFY round(z_score, 10) > 3
