-- uses: basic_report_rows, marks
WITH known AS (
    SELECT destination, coalesce(mark, TIMESTAMP '1970-01-01') AS old_mark
    FROM marks FULL JOIN (SELECT DISTINCT destination FROM push_log) USING (destination)
)
SELECT destination, old_mark, count(event_time) AS rows_due,
       coalesce(max(event_time), old_mark) AS new_mark
FROM known LEFT JOIN basic_report_rows ON event_time > old_mark
GROUP BY destination, old_mark
