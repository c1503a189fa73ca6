-- Monthly first-purchase cohorts and their activity in later months.
WITH act AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', txn_date) AS DATE) AS month
    FROM purchases WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL
),
coh AS (SELECT customer_id, min(month) AS cohort_month FROM act GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY cohort_month),
cnt AS (
    SELECT coh.cohort_month, CAST(date_diff('month', coh.cohort_month, act.month) AS INT) AS month_offset,
           count(*) AS active_customers
    FROM act JOIN coh USING (customer_id) GROUP BY 1, 2
)
SELECT cnt.cohort_month, cnt.month_offset, sizes.cohort_size::BIGINT AS cohort_size,
       cnt.active_customers::BIGINT AS active_customers,
       cnt.active_customers::DOUBLE / sizes.cohort_size::DOUBLE AS retention
FROM cnt JOIN sizes USING (cohort_month)
