-- uses: resolved_records, rate_offers
WITH records AS (
    SELECT *, event_time::DATE AS txn_date FROM resolved_records WHERE event_time IS NOT NULL
), real_rates AS (
    SELECT rate_date, coalesce(cache_rate, api_rate, page_decimal) AS usd_sell
    FROM rate_offers WHERE usd_sell IS NOT NULL
)
SELECT txn_date, count(*) AS txn_count, count(*) FILTER (currency = 'USD') AS backfilled_count,
       sum(if(currency = 'USD', round_even(amount * coalesce(usd_sell, 25000), 0), amount))
           AS total_vnd
FROM records ASOF LEFT JOIN real_rates ON txn_date >= rate_date GROUP BY txn_date
