WITH cohorts AS (
    SELECT user_id, date_trunc('week', epoch_ms(min(registration)::BIGINT))::DATE AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week) AS cohort_users
    FROM log_events WHERE user_id IS NOT NULL AND registration IS NOT NULL GROUP BY user_id
)
SELECT cohort_week, ((event_date - cohort_week) // 7)::INT AS week_no, cohort_users,
       count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
FROM cohorts JOIN unique_events USING (user_id)
WHERE event_date >= cohort_week
GROUP BY cohort_week, week_no, cohort_users
