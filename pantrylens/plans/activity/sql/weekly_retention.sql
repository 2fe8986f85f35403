-- uses: customer_days
WITH weekly AS (
    SELECT DISTINCT customer_id,
        date_trunc('week', first_day)::DATE AS cohort_week,
        date_trunc('week', active_on)::DATE AS monday
    FROM customer_days
), grid AS (
    SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size,
        unnest(generate_series(cohort_week, (SELECT max(monday) FROM weekly), INTERVAL 7 DAY))::DATE AS monday
    FROM weekly
    GROUP BY cohort_week
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS week_no, cohort_size,
    count(customer_id) AS active_customers,
    active_customers / cohort_size AS retention
FROM grid LEFT JOIN weekly USING (cohort_week, monday)
GROUP BY cohort_week, monday, cohort_size
