-- Rows and exact spend per purchase day.
SELECT CAST(txn_date AS DATE) AS purchase_day, count(*)::BIGINT AS n_rows,
       CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(28, 2)) AS total_amount
FROM purchases WHERE txn_date IS NOT NULL GROUP BY 1
