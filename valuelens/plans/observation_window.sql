-- Keyed purchases dated inside the 18 months before the as-of date.
SELECT customer_id, txn_date, amount_usd FROM purchases
WHERE customer_id IS NOT NULL AND txn_date >= TIMESTAMP '2023-06-30 00:00:00' AND txn_date < TIMESTAMP '2024-12-31 00:00:00'
