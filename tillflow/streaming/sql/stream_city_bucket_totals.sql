-- uses: messages
SELECT city, time_bucket(INTERVAL 2 HOUR, event_time) AS bucket_start, count(*) AS txn_count,
       sum(default_vnd) AS total_vnd
FROM messages WHERE clean AND sent_at <= event_time + INTERVAL 24 HOUR GROUP BY 1, 2
