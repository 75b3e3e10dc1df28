WITH sets AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size
    FROM (SELECT DISTINCT user_id, merchant_name FROM card_transactions
          WHERE user_id <> '' AND merchant_name <> '')
    QUALIFY size >= 10
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_merchants,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sets a JOIN sets b ON a.merchant_name = b.merchant_name AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size HAVING similarity >= 0.5
