-- The non-empty lines of the batch files, numbered from the header on, with their cells.
WITH files AS (
    SELECT file_name, modified_at,
           list_filter(regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n'),
                       lambda l: l <> '') AS lines
    FROM batch_files
    WHERE file_name GLOB 'batch_*.csv'
), numbered AS (
    SELECT file_name, modified_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM files
)
SELECT *, list_transform(
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"[^,]*|[^,]*)', 1),
           lambda c: CASE WHEN c LIKE '"%"' THEN replace(c[2:-2], '""', '"') ELSE c END) AS cells
FROM numbered
