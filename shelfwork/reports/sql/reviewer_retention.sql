WITH dated AS (
    SELECT customer_id, review_date,
           date_trunc('month', min(review_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM reviews
    WHERE review_date IS NOT NULL AND customer_id <> 'CANONYMOUS000'
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, review_date)::INTEGER AS months_later,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM dated JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_later, cohort_size
