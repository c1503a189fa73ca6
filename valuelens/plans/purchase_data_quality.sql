-- Rows and share of the purchase log per defect.
WITH t AS (SELECT count(*) AS n FROM purchases),
keyed AS (SELECT customer_id, count(*) AS n FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id),
d AS (
    SELECT 'null_customer' AS defect, count(*) FILTER (WHERE customer_id IS NULL) AS rows FROM purchases
    UNION ALL SELECT 'null_date', count(*) FILTER (WHERE txn_date IS NULL) FROM purchases
    UNION ALL SELECT 'null_amount', count(*) FILTER (WHERE amount_usd IS NULL) FROM purchases
    UNION ALL SELECT 'negative_amount', count(*) FILTER (WHERE amount_usd < 0) FROM purchases
    UNION ALL SELECT 'zero_amount', count(*) FILTER (WHERE amount_usd = 0) FROM purchases
    UNION ALL SELECT 'orphan', coalesce(sum(n), 0) FROM keyed WHERE customer_id NOT IN (SELECT customer_id FROM customers)
    UNION ALL SELECT 'repeated', coalesce(sum(c - 1), 0) FROM (
        SELECT count(*) AS c FROM purchases GROUP BY customer_id, txn_date, amount_usd, recorded_at, receipt_ref)
    UNION ALL SELECT 'late', count(*) FILTER (WHERE date_diff('microsecond', txn_date, recorded_at) > 172800000000) FROM purchases
)
SELECT defect, rows::BIGINT AS rows, rows::DOUBLE / (SELECT n FROM t) AS share FROM d
