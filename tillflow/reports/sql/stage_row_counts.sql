-- uses: landed, resolved_records, marks
WITH fresh AS (
    SELECT * FROM resolved_records
    WHERE event_time > coalesce((SELECT mark FROM marks WHERE destination = 'dashboard_feed'),
                                TIMESTAMP '1970-01-01')
), stages AS (
    SELECT 'staged' AS stage, count(*) AS n_rows FROM landed WHERE in_data_file
    UNION ALL SELECT 'compacted', count(*) FROM resolved_records
    UNION ALL SELECT 'new', count(*) FROM fresh
    UNION ALL SELECT 'ready', count(user_num) FROM fresh
)
SELECT *, n_rows = 0 AS is_empty FROM stages
