-- uses: batch_records
-- Batch records read by their own headers. A user that is no number gives a null user_num.
WITH ruled AS (
    SELECT *, string_split(cell['Transaction_Date'], '/') AS dmy,
           CASE WHEN cell['event_time'] IS NOT NULL THEN 1
                WHEN list_has_all(header, ['Year', 'Month', 'Day', 'Time']) THEN 2
                WHEN 'Transaction_Time' IN header AND len(dmy) = 3 THEN 3
                WHEN cell['Date&Time'] IS NOT NULL THEN 4
                ELSE 0
           END AS time_rule,
           CASE time_rule
                WHEN 2 THEN list_transform([cell['Year'], cell['Month'], cell['Day'], cell['Time']],
                                           lambda p: trim(p, e' \t\r\n'))
                WHEN 3 THEN [dmy[3], dmy[2], dmy[1], cell['Transaction_Time']]
           END AS parts
    FROM batch_records
), texts AS (
    SELECT *,
           trim(CASE time_rule
                     WHEN 1 THEN cell['event_time']
                     WHEN 4 THEN cell['Date&Time']
                     ELSE format('{}-{:0>2}-{:0>2}T{}', parts[1], parts[2], parts[3], parts[4])
                END, e' \t\r\n') AS time_text,
           cell[if('User' IN header, 'User', 'Card')] AS user_text,
           trim(translate(cell[if('Amount' IN header, 'Amount', 'Amount_VND')], '$,', ''),
                e' \t\r\n') AS amount_text
    FROM ruled
)
SELECT file_name, make_timestamp(epoch_us(modified_at)) AS modified_at, time_rule,
       CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d'
                                   || '(:[0-5]\d(\.\d{1,6})?)?(Z|[+-]\d\d:\d\d)?')
            THEN try_cast(regexp_replace(time_text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                 - coalesce(try_cast(ltrim(regexp_extract(time_text, '[+-]\d\d:\d\d$'), '+')
                                     || ':00' AS INTERVAL), INTERVAL 0 HOUR)
       END AS event_time,
       CASE WHEN user_text IS NULL THEN 0
            WHEN regexp_full_match(trim(user_text, e' \t\r\n'),
                                   '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(try_cast(user_text AS DOUBLE)) THEN user_text::DOUBLE
       END AS user_num,
       CASE WHEN regexp_full_match(amount_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(try_cast(amount_text AS DOUBLE)) THEN amount_text::DOUBLE
            ELSE 0
       END AS amount,
       if(starts_with(file_name, 'batch_manual_'), 'USD', 'VND') AS currency,
       coalesce(cell[if('Merchant Name' IN header, 'Merchant Name', 'Merchant_Name')], '')
           AS merchant_name,
       coalesce(cell[if('Merchant City' IN header, 'Merchant City', 'Merchant_City')], '')
           AS merchant_city,
       coalesce(cell[if('Errors?' IN header, 'Errors?', 'Errors')], '') AS error_text,
       coalesce(cell[if('Is Fraud?' IN header, 'Is Fraud?', 'Is Fraud')], '') AS is_fraud
FROM texts
