-- uses: landed
SELECT width_minutes,
       date_trunc('hour', event_time)
           + to_minutes(minute(event_time) // width_minutes * width_minutes) AS bucket_start,
       count(*) AS txn_count, sum(vnd) AS total_vnd
FROM (SELECT *, unnest([10, 25, 60]) AS width_minutes FROM landed WHERE event_time IS NOT NULL)
GROUP BY 1, 2
