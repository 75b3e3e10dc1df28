-- uses: landed
WITH months AS (
    SELECT DISTINCT user_id, date_trunc('month', event_time)::DATE AS month
    FROM landed WHERE event_time IS NOT NULL AND user_id <> ''
), activity AS (
    SELECT *, min(month) OVER (PARTITION BY user_id) AS cohort_month, max(month) OVER () AS last
    FROM months
), grid AS (
    SELECT cohort_month,
           unnest(generate_series(0, date_diff('month', cohort_month, last)))::INT AS months_since,
           count(DISTINCT user_id) AS cohort_users
    FROM activity GROUP BY cohort_month, last
)
SELECT g.*, count(a.user_id) AS active_users, active_users / cohort_users AS retention
FROM grid g LEFT JOIN activity a
  ON a.cohort_month = g.cohort_month AND a.month = g.cohort_month + to_months(months_since)
GROUP BY 1, 2, 3
