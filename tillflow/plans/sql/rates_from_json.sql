WITH answers AS (
    SELECT fetch_id, json_extract(if(json_valid(payload), payload, NULL), '$.Data[*]') AS items
    FROM rate_payloads WHERE http_status < 400
), items AS (
    SELECT fetch_id, unnest(items) AS item, generate_subscripts(items, 1) AS position FROM answers
), sells AS (
    SELECT fetch_id, position, trim(item ->> 'sell', e' \t\r\n') AS text,
           CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(text AS DOUBLE) END AS sell
    FROM items WHERE (item ->> 'currencyCode') = 'USD' AND json_exists(item, '$.sell')
), decided AS (
    SELECT fetch_id, first(sell ORDER BY position) AS usd_sell
    FROM sells WHERE sell IS NULL OR sell > 0 GROUP BY fetch_id
)
SELECT fetch_id, make_timestamp(epoch_us(fetched_at))::DATE AS rate_date, usd_sell
FROM rate_payloads LEFT JOIN decided USING (fetch_id)
