WITH counts AS (
    SELECT field_name, value, count(*) AS n
    FROM card_transactions UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(*)))
    GROUP BY ALL
), fields AS (SELECT column_name AS field_name FROM (DESCRIBE card_transactions))
SELECT field_name,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (value = ''), 0)::BIGINT AS empty_count,
       coalesce(sum(n) FILTER (regexp_matches(value, '^[ \t\r\n]|[ \t\r\n]$')), 0)::BIGINT
           AS padded_count,
       count(*) FILTER (value <> '') AS distinct_count, max(length(value))::INT AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value <> '') AS top_value,
       coalesce(max(n) FILTER (value <> ''), 0) AS top_count
FROM fields LEFT JOIN counts USING (field_name) GROUP BY field_name
