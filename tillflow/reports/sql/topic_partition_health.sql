WITH steps AS (
    SELECT *, make_timestamp(epoch_us(sent_at))::DATE AS sent_date,
           msg_offset - lag(msg_offset) OVER w - 1 AS skipped, sent_at < lag(sent_at) OVER w AS back
    FROM card_messages WINDOW w AS (PARTITION BY partition_no ORDER BY msg_offset)
)
SELECT partition_no, sent_date, count(*) AS messages,
       count(*) / sum(count(*)) OVER (PARTITION BY sent_date) AS day_share,
       count(DISTINCT msg_key) AS distinct_keys,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       coalesce(sum(skipped), 0)::BIGINT AS skipped_offsets,
       count(*) FILTER (back) AS time_reversals
FROM steps GROUP BY partition_no, sent_date
