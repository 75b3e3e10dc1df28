-- uses: transactions
-- Source rows with the time that publishing reads from them.
WITH joined AS (
    SELECT *, trim(txn_year, e' \t\r\n') || '-' || trim(txn_month, e' \t\r\n') || '-'
              || trim(txn_day, e' \t\r\n') || ' ' || trim(txn_time, e' \t\r\n') AS text
    FROM transactions
)
SELECT * EXCLUDE (text),
       CASE WHEN regexp_full_match(text, '\d{4}-\d\d?-\d\d? ([01]\d|2[0-3])(:[0-5]\d){1,2}')
             AND text NOT LIKE '0000%'
            THEN try_strptime(text, ['%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S'])
       END AS snapshot_time
FROM joined
