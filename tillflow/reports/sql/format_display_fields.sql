WITH parts AS (
    SELECT *,
           try_cast(regexp_extract(trim(txn_day, e' \t\r\n'), '^[+-]?\d+$') AS INT) AS d,
           try_cast(regexp_extract(trim(txn_month, e' \t\r\n'), '^[+-]?\d+$') AS INT) AS m,
           try_cast(regexp_extract(trim(replace(amount, '$', ''), e' \t\r\n'),
                                   '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS FLOAT) AS usd
    FROM card_transactions
)
SELECT user_id, card_no,
       coalesce(printf('%02d/%02d/%s', d, m, coalesce(txn_year, 'None')), '') AS date_dmy,
       coalesce(txn_time || if(len(string_split(txn_time, ':')) = 2, ':00', ''), '') AS time_hms,
       CASE WHEN isfinite(usd) THEN usd END AS amount_usd
FROM parts
