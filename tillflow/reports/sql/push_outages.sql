WITH requests AS (
    SELECT run_id, batch_no, count(*) FILTER (http_status = 200) > 0 AS ok, max(n_rows) AS size,
           make_timestamp(min(epoch_us(sent_at))) AS time
    FROM push_log GROUP BY run_id, batch_no
), failures AS (
    SELECT *, batch_no - row_number() OVER (PARTITION BY run_id ORDER BY batch_no) AS stretch
    FROM requests WHERE NOT ok
), outages AS (
    SELECT run_id, min(batch_no) AS first_batch, max(batch_no) AS last_batch,
           sum(size)::BIGINT AS lost_rows, min(time) AS started_at, max(time) AS ended_at
    FROM failures GROUP BY run_id, stretch
)
SELECT *, EXISTS (SELECT 1 FROM requests r
                  WHERE r.run_id = o.run_id AND r.ok AND r.batch_no > o.last_batch) AS recovered
FROM outages o
