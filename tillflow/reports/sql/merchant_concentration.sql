-- uses: landed
WITH totals AS (
    SELECT merchant_name, count(*) AS txn_count, sum(vnd) AS total_vnd
    FROM landed WHERE merchant_name <> '' GROUP BY merchant_name
)
SELECT *, row_number() OVER w AS place, rank() OVER (ORDER BY txn_count DESC) AS count_rank,
       sum(total_vnd) OVER w / nullif(sum(total_vnd) OVER (), 0) AS cumulative_share
FROM totals WINDOW w AS (ORDER BY total_vnd DESC, merchant_name)
