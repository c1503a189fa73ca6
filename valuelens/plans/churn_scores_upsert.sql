-- Every customer with its usable outside estimate, null when none.
SELECT c.customer_id, e.churn_probability, e.scored_at
FROM customers c LEFT JOIN (
    SELECT customer_id, churn_probability, scored_at FROM churn_estimates
    WHERE churn_probability IS NOT NULL AND churn_probability >= 0 AND churn_probability <= 1
) e USING (customer_id)
