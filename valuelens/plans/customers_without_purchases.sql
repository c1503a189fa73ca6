-- Customers with no dated purchase in the observation window.
WITH scoped AS (
    SELECT customer_id, txn_date FROM purchases
    WHERE customer_id IS NOT NULL AND (txn_date IS NULL OR (txn_date >= TIMESTAMP '2023-06-30 00:00:00' AND txn_date < TIMESTAMP '2024-12-31 00:00:00'))
),
k AS (SELECT customer_id, max((txn_date IS NOT NULL)::INT) AS dated, max((txn_date IS NULL)::INT) AS undated
      FROM scoped GROUP BY customer_id)
SELECT c.customer_id, c.churned, coalesce(k.undated, 0) = 1 AS has_undated
FROM customers c LEFT JOIN k USING (customer_id)
WHERE coalesce(k.dated, 0) = 0
