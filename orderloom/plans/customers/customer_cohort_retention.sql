WITH named AS (
    SELECT trim(regexp_replace(lower(customer_name), ' +', ' ', 'g'), ' ') AS customer,
        date_trunc('month', received_at)::DATE AS month
    FROM order_archive WHERE customer <> ''
), cohorts AS (
    SELECT *, min(month) OVER (PARTITION BY customer) AS cohort_month FROM named
), sized AS (
    SELECT *, count(DISTINCT customer) OVER (PARTITION BY cohort_month) AS cohort_size FROM cohorts
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_later,
    count(DISTINCT customer) AS customers, count(*) AS orders, cohort_size,
    customers / cohort_size AS retention
FROM sized GROUP BY cohort_month, month, cohort_size
