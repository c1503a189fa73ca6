-- Every purchase row with the first rejection reason that applies.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id, txn_date, amount_usd, recorded_at, receipt_ref) AS copy_no
    FROM purchases
)
SELECT customer_id, txn_date, amount_usd, recorded_at, receipt_ref,
       CASE WHEN customer_id IS NULL THEN 'null_customer'
            WHEN txn_date IS NULL THEN 'null_date'
            WHEN amount_usd IS NULL THEN 'null_amount'
            WHEN customer_id NOT IN (SELECT customer_id FROM customers) THEN 'orphan'
            WHEN copy_no > 1 THEN 'repeated' END AS reason
FROM numbered
