-- uses: landed
SELECT (i // 24)::INT AS weekday_num, (i % 24)::INT AS txn_hour,
       ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][i // 24 + 1]
           AS weekday_name,
       count(event_time) AS txn_count, coalesce(sum(vnd), 0) AS total_vnd,
       median(vnd) FILTER (vnd > 0) AS median_vnd
FROM range(168) cells(i) LEFT JOIN landed ON i = (isodow(event_time) - 1) * 24 + hour(event_time)
GROUP BY i
