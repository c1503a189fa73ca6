-- Customers with a 0/1 churn label, columns unchanged.
SELECT customer_id, loyalty_score, churned, region, channel, signup_ts FROM customers WHERE churned IS NOT NULL
