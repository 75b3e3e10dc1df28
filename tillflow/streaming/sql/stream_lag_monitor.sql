-- uses: messages
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS messages,
       count(*) - count(lag) AS undated, count(*) FILTER (lag < 0) AS early,
       count(*) FILTER (lag > 3600) AS over_1h, count(*) FILTER (lag > 86400) AS over_24h,
       floor(max(lag))::BIGINT AS max_lag_seconds
FROM (SELECT sent_at, (epoch_us(sent_at) - epoch_us(event_time)) / 1e6 AS lag FROM messages)
GROUP BY 1
