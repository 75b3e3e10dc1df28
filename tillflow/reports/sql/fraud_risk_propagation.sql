-- uses: transactions
WITH RECURSIVE links AS (
    SELECT 'u' || user_id AS u, 'm' || merchant_name AS m, count(*) AS weight,
           count(*) FILTER (fraud) AS frauds
    FROM transactions WHERE user_id <> '' AND merchant_name <> '' GROUP BY 1, 2
), arcs AS (
    SELECT *, weight / sum(weight) OVER (PARTITION BY source) AS share,
           coalesce(sum(frauds) OVER (PARTITION BY target) / nullif(sum(frauds) OVER (), 0), 0)
               AS prior
    FROM (SELECT u AS source, m AS target, weight, frauds FROM links
          UNION ALL SELECT m, u, weight, 0 FROM links)
), walk AS (
    SELECT DISTINCT 0 AS step, target AS node, prior AS score FROM arcs
    UNION ALL
    SELECT step + 1, target, 0.15 * prior + 0.85 * sum(score * share)
    FROM walk JOIN arcs ON source = node WHERE step < 10 GROUP BY step, target, prior
)
SELECT if(node[1] = 'u', 'user', 'merchant') AS node_type, node[2:] AS node_id, score
FROM walk WHERE step = 10
