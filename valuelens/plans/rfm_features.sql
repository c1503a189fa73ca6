-- Last purchase, count, spend and recency per customer with an in-scope purchase.
WITH scoped AS (
    SELECT * FROM purchases
    WHERE customer_id IS NOT NULL AND (txn_date IS NULL OR (txn_date >= TIMESTAMP '2023-06-30 00:00:00' AND txn_date < TIMESTAMP '2024-12-31 00:00:00'))
)
SELECT customer_id, max(txn_date) AS last_purchase, count(txn_date)::BIGINT AS frequency,
       CAST(coalesce(sum(amount_usd), 0) AS DOUBLE) AS monetary,
       CAST(floor(date_diff('microsecond', max(txn_date), TIMESTAMP '2024-12-31 00:00:00') / 86400000000.0) AS BIGINT) AS recency_days
FROM scoped GROUP BY customer_id
