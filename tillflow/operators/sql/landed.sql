-- Landed rows with plain UTC times, a grouping city, a summable amount and the reports' user.
SELECT * REPLACE (make_timestamp(epoch_us(landed_at)) AS landed_at,
                  make_timestamp(epoch_us(event_time)) AS event_time),
       lower(trim(coalesce(merchant_city, ''), e' \t\r\n')) AS city,
       CASE WHEN isfinite(amount_vnd) THEN amount_vnd ELSE 0 END AS vnd,
       file_name GLOB 'part-*.parquet' AS in_data_file,
       CASE WHEN coalesce(user_id, '') = '' THEN 0
            WHEN regexp_full_match(trim(user_id, e' \t\r\n'),
                                   '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(try_cast(user_id AS DOUBLE)) THEN user_id::DOUBLE
       END AS user_num
FROM landed_transactions
