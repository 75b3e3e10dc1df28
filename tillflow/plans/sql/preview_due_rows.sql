-- uses: resolved_records, marks
SELECT user_num,
       replace(strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS date_time,
       amount, merchant_name, merchant_city, error_text, is_fraud,
       strftime(event_time, '%Y-%m-%d') AS txn_date, hour(event_time)::INT AS txn_hour,
       strftime(event_time, '%Y-%m-%dT%H:00:00Z') AS bucket_60min,
       strftime(time_bucket(INTERVAL 2 HOUR, event_time), '%Y-%m-%dT%H:00:00Z') AS bucket_2h,
       (isodow(event_time) - 1)::INT AS weekday_num, dayname(event_time) AS weekday_name,
       (isodow(event_time) >= 6)::INT AS is_weekend,
       (lower(trim(error_text, e' \t\r\n')) NOT IN ('', 'no', 'none', 'false'))::INT AS has_error,
       (lower(trim(is_fraud, e' \t\r\n')) IN ('yes', 'true', '1'))::INT AS fraud_flag
FROM resolved_records
WHERE user_num IS NOT NULL AND event_time > coalesce(
    (SELECT mark FROM marks WHERE destination = 'dashboard_feed'), TIMESTAMP '1970-01-01')
