-- Purchase keys absent from the customer register.
SELECT customer_id, count(*)::BIGINT AS rows, CAST(coalesce(sum(amount_usd), 0) AS DOUBLE) AS amount,
       min(txn_date) AS first_txn, max(txn_date) AS last_txn
FROM purchases
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
GROUP BY customer_id
