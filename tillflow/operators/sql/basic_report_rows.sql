-- uses: landed
SELECT event_time, user_num,
       replace(strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS date_time,
       vnd AS amount,
       coalesce(merchant_name, '') AS merchant_name, coalesce(merchant_city, '') AS merchant_city,
       coalesce(error_text, '') AS error_text, coalesce(is_fraud, '') AS is_fraud,
       strftime(event_time, '%Y-%m-%d') AS txn_date, hour(event_time)::INT AS txn_hour
FROM landed
WHERE event_time IS NOT NULL AND user_num IS NOT NULL
