-- uses: transactions
WITH RECURSIVE links AS (
    SELECT DISTINCT user_id, card_no, merchant_name FROM transactions
    WHERE fraud AND has_card AND merchant_name <> ''
), ties AS (
    SELECT DISTINCT a.merchant_name AS one, b.merchant_name AS other
    FROM links a JOIN links b USING (user_id, card_no)
), reached AS (
    SELECT one AS merchant_name, one AS origin FROM ties GROUP BY one HAVING min(other) = one
    UNION
    SELECT other, origin FROM reached JOIN ties ON one = merchant_name WHERE other > origin
), rings AS (SELECT merchant_name, min(origin) AS ring_id FROM reached GROUP BY merchant_name)
SELECT user_id, card_no, merchant_name, ring_id,
       count(DISTINCT [user_id, card_no]) OVER (PARTITION BY ring_id) AS ring_cards,
       count(DISTINCT merchant_name) OVER (PARTITION BY ring_id) AS ring_merchants
FROM links JOIN rings USING (merchant_name)
