-- uses: rate_offers
WITH calendar AS (
    SELECT unnest(generate_series(min(rate_date), max(rate_date), INTERVAL 1 DAY))::DATE
               AS rate_date
    FROM rate_offers
)
SELECT rate_date, coalesce(cache_rate, api_rate, page_rate, 25000) AS usd_sell,
       CASE WHEN cache_rate IS NOT NULL THEN 'cache' WHEN api_rate IS NOT NULL THEN 'api'
            WHEN page_rate IS NOT NULL THEN 'page' ELSE 'default' END AS rate_source
FROM calendar LEFT JOIN rate_offers USING (rate_date)
