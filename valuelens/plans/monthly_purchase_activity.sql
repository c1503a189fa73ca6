-- Rows, distinct buyers and spend per purchase month.
SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month, count(*)::BIGINT AS n_rows,
       count(DISTINCT customer_id)::BIGINT AS n_buyers,
       CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(28, 2)) AS total_amount
FROM purchases WHERE txn_date IS NOT NULL GROUP BY 1
