-- uses: messages
SELECT if(coalesce(user_id, '') = '', 0, try_cast(regexp_extract(
           trim(user_id, e' \t\r\n'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE))
           AS user_num,
       strftime(event_time, '%Y-%m-%dT%H:%M:%S+00:00') AS date_time, default_vnd AS amount,
       coalesce(merchant_name, '') AS merchant_name, coalesce(merchant_city, '') AS merchant_city,
       strftime(time_bucket(INTERVAL 2 HOUR, event_time), '%Y-%m-%dT%H:%M:%SZ') AS bucket_2h,
       dayname(event_time) AS weekday_name, (isodow(event_time) >= 6)::INT AS is_weekend,
       0 AS has_error, 0 AS fraud_flag
FROM messages WHERE clean AND event_time > TIMESTAMP '1970-01-01' AND isfinite(user_num)
