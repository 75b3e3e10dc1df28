-- uses: landed
WITH grains AS (
    SELECT *, unnest(['day', 'month', 'year', 'merchant', 'total']) AS grain,
           unnest([strftime(event_time, '%Y-%m-%d'), strftime(event_time, '%Y-%m'),
                   strftime(event_time, '%Y'), 'all', 'all']) AS period_label
    FROM landed WHERE event_time IS NOT NULL
)
SELECT grain, if(grain = 'total', '', coalesce(merchant_name, '')) AS merchant_name, period_label,
       count(*) AS txn_count, sum(vnd) AS total_vnd,
       count(DISTINCT nullif(user_id, '')) AS user_count
FROM grains GROUP BY 1, 2, 3
