-- uses: transactions, resolve_daily_rates
WITH real_rates AS (SELECT * FROM resolve_daily_rates WHERE rate_source <> 'default')
SELECT user_id, card_no, event_time, merchant_name, merchant_city, rate_date,
       coalesce(r.usd_sell, 25000) AS usd_sell,
       coalesce(round_even(abs(usd) * coalesce(r.usd_sell, 25000), 0), 0) AS amount_vnd
FROM (SELECT *, event_time::DATE AS day FROM transactions WHERE clean) t
ASOF LEFT JOIN real_rates r ON t.day >= r.rate_date
