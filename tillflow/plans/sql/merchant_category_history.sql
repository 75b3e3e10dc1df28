-- uses: transactions
WITH counts AS (
    SELECT merchant_name, date_trunc('month', event_time)::DATE AS month, mcc, count(*) AS n
    FROM transactions WHERE event_time IS NOT NULL AND merchant_name <> '' AND mcc <> ''
    GROUP BY ALL
), months AS (
    SELECT merchant_name, month, first(mcc ORDER BY n DESC, mcc) AS mcc, sum(n) AS n
    FROM counts GROUP BY merchant_name, month
), starts AS (
    SELECT * FROM months
    QUALIFY mcc IS DISTINCT FROM lag(mcc) OVER (PARTITION BY merchant_name ORDER BY month)
), versions AS (
    SELECT merchant_name, (row_number() OVER w)::INT AS version_no, mcc, month AS valid_from,
           lead(month) OVER w AS valid_to
    FROM starts WINDOW w AS (PARTITION BY merchant_name ORDER BY month)
)
SELECT v.*, sum(m.n)::BIGINT AS txn_count
FROM months m ASOF JOIN versions v ON m.merchant_name = v.merchant_name AND m.month >= v.valid_from
GROUP BY ALL
