-- uses: rates_from_json, rates_from_html
-- What each source offers on each day that any of them names.
WITH cached AS (
    SELECT try_strptime(cache_date, '%d/%m/%Y')::DATE AS rate_date,
           max(usd_sell) FILTER (isfinite(usd_sell) AND usd_sell <> 0) AS cache_rate,
           count(*) AS cache_records
    FROM rate_cache
    WHERE regexp_full_match(cache_date, '\d\d/\d\d/\d{4}') AND rate_date IS NOT NULL
    GROUP BY rate_date
), api AS (
    SELECT rate_date, count(*) AS api_fetches, count(usd_sell) AS api_usable,
           any_value(usd_sell ORDER BY fetched_at, fetch_id) AS api_rate
    FROM rates_from_json JOIN rate_payloads USING (fetch_id) GROUP BY rate_date
), page AS (
    SELECT rate_date, count(*) AS page_fetches, count(usd_sell) AS page_usable,
           any_value(usd_sell ORDER BY fetched_at, fetch_id) AS page_rate,
           any_value(usd_sell_decimal ORDER BY fetched_at, fetch_id) AS page_decimal
    FROM rates_from_html JOIN rate_pages USING (fetch_id) GROUP BY rate_date
)
SELECT * FROM cached FULL JOIN api USING (rate_date) FULL JOIN page USING (rate_date)
