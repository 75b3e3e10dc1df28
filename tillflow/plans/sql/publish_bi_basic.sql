-- uses: basic_report_rows, marks
SELECT * EXCLUDE (event_time) FROM basic_report_rows
WHERE event_time > coalesce((SELECT mark FROM marks WHERE destination = 'dashboard_basic'),
                            TIMESTAMP '1970-01-01')
