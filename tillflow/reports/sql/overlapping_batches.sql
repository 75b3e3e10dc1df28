-- uses: batch_records
WITH traced AS (
    SELECT file_name,
           min({time: modified_at, name: file_name}) OVER (PARTITION BY header_line, line) AS origin
    FROM batch_records
)
SELECT file_name, count(*) AS n_rows, count(*) FILTER (origin.name <> file_name) AS seen_rows,
       (min(origin)).name AS first_source, seen_rows = n_rows AS full_copy
FROM traced GROUP BY file_name HAVING seen_rows > 0
