-- uses: transactions
WITH places AS (
    SELECT kind, place, count(*) AS n, count(*) FILTER (fraud) AS hits, hits / n AS p
    FROM (SELECT fraud, unnest(['merchant', 'city']) AS kind, unnest([merchant_name, city]) AS place
          FROM transactions)
    WHERE place <> '' GROUP BY kind, place
)
SELECT kind, place, n AS txn_count, hits AS fraud_count,
       (p + 1.96 ** 2 / (2 * n) - 1.96 * sqrt(p * (1 - p) / n + 1.96 ** 2 / (4 * n * n)))
           / (1 + 1.96 ** 2 / n) AS rate_floor,
       (SELECT avg(fraud::INT) FROM transactions) AS overall_rate
FROM places
WHERE n >= 20 AND hits > 0 AND rate_floor > (SELECT avg(fraud::INT) FROM transactions)
