-- uses: batch_lines
WITH sizes AS (
    SELECT file_name, arg_min(len(cells), line_no) AS width, count(*) - 1 AS records
    FROM batch_lines GROUP BY file_name
)
SELECT file_name,
       CASE WHEN NOT (file_name GLOB 'batch_*.csv') THEN 'ignored'
            WHEN file_text IS NULL THEN 'unreadable' ELSE 'read' END AS status,
       CASE WHEN status = 'read' THEN coalesce(width, 0)::INT END AS n_columns,
       CASE WHEN status = 'read' THEN coalesce(records, 0) END AS n_rows
FROM batch_files LEFT JOIN sizes USING (file_name)
