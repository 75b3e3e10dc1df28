-- uses: landed
WITH met AS (
    SELECT *, greatest(TIMESTAMP '1970-01-01', max(event_time) OVER (
               ORDER BY (epoch_us(landed_at) + 599999999) // 600000000
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS mark
    FROM landed
)
SELECT landed_at::DATE AS landed_date, count(*) FILTER (event_time > mark) AS published_rows,
       count(*) FILTER (event_time = mark) AS tied_rows,
       count(*) FILTER (event_time < mark) AS late_rows,
       count(*) FILTER (event_time IS NULL) AS timeless_rows,
       coalesce(sum(vnd) FILTER (event_time <= mark), 0) AS missed_vnd
FROM met GROUP BY 1
