-- uses: batch_lines, batch_records
WITH headers AS (
    SELECT line AS header_line, generate_subscripts(cells, 1)::INT AS column_no,
           unnest(cells) AS column_name
    FROM (SELECT DISTINCT line, cells FROM batch_lines WHERE line_no = 1)
), kinds AS (
    SELECT h.*, trim(r.cells[column_no], e' \t\r\n') AS text,
           CASE WHEN r.line IS NULL THEN NULL
                WHEN coalesce(r.cells[column_no], '') = '' THEN 'empty'
                WHEN regexp_full_match(text, '[+-]?\d+')
                 AND try_cast(text AS BIGINT) IS NOT NULL THEN 'integer'
                WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(text AS DOUBLE)) THEN 'number'
                WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d'
                                       || '(:[0-5]\d(\.\d{1,6})?)?(Z|[+-]\d\d:\d\d)?')
                 AND try_cast(text[1:10] AS DATE) IS NOT NULL THEN 'time'
                ELSE 'text' END AS kind
    FROM headers h LEFT JOIN batch_records r USING (header_line)
)
SELECT header_line, column_no, column_name,
       count(*) FILTER (kind = 'empty') AS empty_cells,
       count(*) FILTER (kind = 'integer') AS integer_cells,
       count(*) FILTER (kind = 'number') AS number_cells,
       count(*) FILTER (kind = 'time') AS time_cells,
       count(*) FILTER (kind = 'text') AS text_cells,
       CASE string_agg(DISTINCT nullif(kind, 'empty'), '+' ORDER BY nullif(kind, 'empty'))
            WHEN 'integer' THEN 'bigint' WHEN 'number' THEN 'double'
            WHEN 'integer+number' THEN 'double' WHEN 'time' THEN 'timestamp'
            ELSE 'string' END AS inferred_type
FROM kinds GROUP BY header_line, column_no, column_name
