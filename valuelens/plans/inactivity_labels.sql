-- Buyers of the observation window; churned when they do not buy in the next 180 days.
WITH w AS (SELECT DISTINCT customer_id FROM purchases
           WHERE customer_id IS NOT NULL AND txn_date >= TIMESTAMP '2023-06-30 00:00:00' AND txn_date < TIMESTAMP '2024-12-31 00:00:00'),
h AS (SELECT DISTINCT customer_id FROM purchases
      WHERE customer_id IS NOT NULL AND txn_date >= TIMESTAMP '2024-12-31 00:00:00' AND txn_date < TIMESTAMP '2025-06-29 00:00:00')
SELECT w.customer_id, CAST(CASE WHEN h.customer_id IS NULL THEN 1 ELSE 0 END AS INT) AS churned
FROM w LEFT JOIN h USING (customer_id)
