-- uses: resolved_records
SELECT file_name, time_rule, event_time FROM resolved_records
