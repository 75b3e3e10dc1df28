-- uses: resolve_daily_rates, rate_offers
WITH days AS (
    SELECT *, median(usd_sell) FILTER (rate_source <> 'default')
                  OVER (ORDER BY rate_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline
    FROM resolve_daily_rates
)
SELECT rate_date, usd_sell, rate_source,
       coalesce(api_fetches, 0) AS api_fetches, coalesce(api_usable, 0) AS api_usable,
       coalesce(page_fetches, 0) AS page_fetches, coalesce(page_usable, 0) AS page_usable,
       baseline, coalesce(abs(usd_sell - baseline) > 0.05 * baseline, false) AS suspicious
FROM days LEFT JOIN rate_offers USING (rate_date)
