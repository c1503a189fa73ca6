-- Keyed purchases with their timestamp and amount, repeats kept.
SELECT customer_id, txn_date, amount_usd FROM purchases WHERE customer_id IS NOT NULL
