-- uses: snapshot_times
SELECT count(*) AS total_rows, count(snapshot_time) AS valid_rows,
       total_rows - valid_rows AS missing_rows,
       min(snapshot_time) AS first_time, max(snapshot_time) AS last_time
FROM snapshot_times
