-- uses: landed
WITH cities AS (
    SELECT city, count(*) FILTER (isodow(event_time) < 6) AS weekday_count,
           count(*) FILTER (isodow(event_time) >= 6) AS weekend_count,
           coalesce(sum(vnd) FILTER (isodow(event_time) < 6), 0) AS weekday_vnd,
           coalesce(sum(vnd) FILTER (isodow(event_time) >= 6), 0) AS weekend_vnd
    FROM landed WHERE event_time IS NOT NULL GROUP BY city
)
SELECT *, (weekend_vnd / 2) / nullif(weekday_vnd / 5, 0) AS weekend_lift,
       (rank() OVER (ORDER BY weekday_vnd + weekend_vnd DESC))::INT AS spend_rank
FROM cities
