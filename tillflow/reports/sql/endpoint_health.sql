WITH requests AS (
    SELECT destination, make_timestamp(min(epoch_us(sent_at)))::DATE AS sent_date,
           max(n_rows) AS size, list(coalesce(http_status, 0)) AS statuses, 200 IN statuses AS ok
    FROM push_log GROUP BY destination, run_id, batch_no
)
SELECT destination, sent_date, count(*) AS requests, count(*) FILTER (NOT ok) AS refused_requests,
       count(*) FILTER (NOT ok AND 429 IN statuses) AS throttled_requests,
       count(*) FILTER (list_max(statuses) = 0) AS unanswered_requests,
       sum(if(ok, size, 0))::BIGINT AS accepted_rows, sum(if(ok, 0, size))::BIGINT AS refused_rows
FROM requests GROUP BY destination, sent_date
