-- uses: valid_trades
WITH visits AS (
    SELECT user_id, day, date_trunc('month', min(day) OVER (PARTITION BY user_id))::DATE AS cohort_month FROM valid_trades
)
SELECT cohort_month, datediff('month', cohort_month, day) AS months_since, count(DISTINCT user_id) AS active_users,
       cohort_users, active_users / cohort_users AS retention
FROM visits
JOIN (SELECT cohort_month, count(DISTINCT user_id) AS cohort_users FROM visits GROUP BY ALL) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_users
