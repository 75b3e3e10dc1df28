-- Each destination's mark in UTC; the epoch if its text is no ISO time.
WITH texts AS (SELECT destination, trim(mark_text, e' \t\r\n') AS text FROM push_marks)
SELECT destination, coalesce(
       CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d'
                                   || '(:[0-5]\d(\.\d{1,6})?)?(Z|[+-]\d\d:\d\d)?')
            THEN try_cast(regexp_replace(text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                 - coalesce(try_cast(ltrim(regexp_extract(text, '[+-]\d\d:\d\d$'), '+')
                                     || ':00' AS INTERVAL), INTERVAL 0 HOUR)
       END, TIMESTAMP '1970-01-01') AS mark
FROM texts
