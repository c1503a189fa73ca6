-- Customers, keyed transactions and observed churn rate.
SELECT (SELECT count(*) FROM customers)::BIGINT AS n_customers,
       (SELECT count(customer_id) FROM purchases)::BIGINT AS n_transactions,
       (SELECT avg(churned::DOUBLE) FROM customers) AS churn_rate
