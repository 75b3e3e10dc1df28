SELECT run_id, count(DISTINCT row_no) AS total_rows,
       count(DISTINCT row_no) FILTER (outcome = 'queued') AS sent_rows,
       total_rows - sent_rows AS failed_rows,
       count(DISTINCT row_no) FILTER (attempt > 1) AS retried_rows,
       100 * sent_rows / total_rows AS success_pct,
       (max(epoch_us(logged_at)) - min(epoch_us(logged_at))) / 1e6 AS elapsed_seconds,
       total_rows / nullif(elapsed_seconds, 0) AS rows_per_second
FROM send_log GROUP BY run_id
