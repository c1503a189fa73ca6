WITH days AS (
    SELECT DISTINCT customer_id, txn_date::DATE AS d FROM purchases
    WHERE customer_id IS NOT NULL AND txn_date >= TIMESTAMP '2023-06-30' AND txn_date < TIMESTAMP '2024-12-31'
),
gaps AS (SELECT customer_id, d, d - lag(d) OVER (PARTITION BY customer_id ORDER BY d) AS gap FROM days)
-- Usual and longest time between purchase days, and whether the silence since the last one is longer.
SELECT customer_id, count(*)::BIGINT AS purchase_days, median(gap)::DOUBLE AS median_gap_days,
       max(gap)::BIGINT AS longest_gap_days, (DATE '2024-12-31' - max(d))::BIGINT AS silent_days,
       (DATE '2024-12-31' - max(d)) > max(gap) AS overdue
FROM gaps GROUP BY customer_id
