-- uses: transactions
WITH users AS (
    SELECT user_id, count(*) AS txn_count, count(*) FILTER (fraud) AS fraud_count,
           count(*) FILTER (failed) AS error_count
    FROM transactions WHERE user_id <> '' GROUP BY user_id
)
SELECT *,
       fraud_count * sum(txn_count) OVER () / nullif(txn_count * sum(fraud_count) OVER (), 0)
           AS fraud_lift,
       error_count * sum(txn_count) OVER () / nullif(txn_count * sum(error_count) OVER (), 0)
           AS error_lift
FROM users QUALIFY fraud_lift > 1 OR error_lift > 1
