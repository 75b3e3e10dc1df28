-- uses: rate_offers
SELECT rate_date, coalesce(cache_rate, api_rate, page_rate) AS usd_sell,
       CASE WHEN cache_rate IS NOT NULL THEN 'kept' WHEN cache_records > 0 THEN 'replaced'
            ELSE 'inserted' END AS merge_action
FROM rate_offers WHERE usd_sell IS NOT NULL
