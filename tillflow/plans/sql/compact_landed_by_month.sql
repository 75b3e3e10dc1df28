-- uses: landed
SELECT coalesce(strftime(event_time, '%Y-%m'), 'unknown') AS event_month, count(*) AS n_rows,
       count(DISTINCT file_name) AS source_files, sum(vnd) AS total_vnd,
       min(event_time) AS first_time, max(event_time) AS last_time,
       ceil(count(*) / 2000000)::INT AS output_files
FROM landed WHERE in_data_file GROUP BY 1
