WITH merchants AS (
    SELECT merchant_name, count(*) AS txn_count FROM card_transactions GROUP BY merchant_name
), intact AS (
    SELECT merchant_name AS original, printf('%.5E', try_cast(merchant_name AS DOUBLE)) AS cut
    FROM merchants WHERE regexp_full_match(merchant_name, '-?[1-9]\d{11,18}')
)
SELECT merchant_name, txn_count, count(original) AS candidates,
       CASE WHEN count(original) = 1 THEN min(original) END AS repaired_name
FROM merchants LEFT JOIN intact ON cut = printf('%.5E', try_cast(merchant_name AS DOUBLE))
WHERE regexp_full_match(merchant_name, '-?\d(\.\d{1,5})?E\+\d\d')
GROUP BY merchant_name, txn_count
