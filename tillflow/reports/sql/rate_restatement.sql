-- uses: messages, resolve_daily_rates
SELECT event_time::DATE AS txn_date, count(*) AS txn_count,
       count(*) FILTER (coalesce(sent.rate_source, 'default') = 'default') AS default_count,
       coalesce(sum(round_even(abs(usd) * coalesce(sent.usd_sell, 25000), 0)), 0) AS booked_vnd,
       coalesce(sum(round_even(abs(usd) * coalesce(paid.usd_sell, 25000), 0)), 0) AS restated_vnd,
       restated_vnd - booked_vnd AS difference_vnd
FROM messages
LEFT JOIN resolve_daily_rates sent ON sent.rate_date = sent_at::DATE
LEFT JOIN resolve_daily_rates paid ON paid.rate_date = event_time::DATE
WHERE clean AND event_time IS NOT NULL GROUP BY 1
