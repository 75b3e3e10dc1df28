-- uses: transactions
WITH split AS (
    SELECT channel, fraud, count(*) OVER (PARTITION BY channel) AS channel_rows,
           list_distinct(list_filter(
               list_transform(string_split(error_text, ','), lambda p: lower(trim(p, e' \t\r\n'))),
               lambda p: p NOT IN ('', 'no', 'none', 'false'))) AS reasons
    FROM transactions
)
SELECT channel, reason, count(*) AS txn_count, count(*) FILTER (len(reasons) = 1) AS sole_count,
       count(*) FILTER (fraud) AS fraud_count, count(*) / max(channel_rows) AS channel_rate
FROM (SELECT *, unnest(reasons) AS reason FROM split) GROUP BY channel, reason
