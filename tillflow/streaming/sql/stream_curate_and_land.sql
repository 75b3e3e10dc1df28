-- uses: messages, resolve_daily_rates
SELECT user_id, card_no, event_time,
       try_cast(regexp_extract(trim(txn_time[1:2], e' \t\r\n'), '^[+-]?\d+$') AS INT) AS event_hour,
       if(isodow(event_time) = 7, 'Chủ Nhật', 'Thứ ' || (isodow(event_time) + 1)) AS day_label,
       coalesce(round_even(abs(usd) * coalesce(usd_sell, 25000), 0), 0) AS amount_vnd,
       merchant_name, merchant_city, error_text, is_fraud
FROM messages LEFT JOIN resolve_daily_rates ON rate_date = sent_at::DATE WHERE clean
