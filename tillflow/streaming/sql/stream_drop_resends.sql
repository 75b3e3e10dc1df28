WITH flagged AS (
    SELECT *, coalesce(epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER (
               PARTITION BY msg_key, msg_value
               ORDER BY sent_at, partition_no, msg_offset) > 60000000, true) AS original
    FROM card_messages
), chains AS (
    SELECT *, count(*) FILTER (original)
                  OVER (PARTITION BY msg_key, msg_value ORDER BY sent_at) AS chain
    FROM flagged
)
SELECT partition_no, msg_offset, make_timestamp(epoch_us(sent_at)) AS sent_at,
       count(*) OVER (PARTITION BY msg_key, msg_value, chain) AS copies
FROM chains QUALIFY original
