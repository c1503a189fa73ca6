WITH windows(as_of, start_ts) AS (VALUES (TIMESTAMP '2024-12-31 00:00:00', TIMESTAMP '2023-06-30 00:00:00')),
scoped AS (
    SELECT w.as_of, p.customer_id, p.txn_date, p.amount_usd
    FROM purchases p JOIN windows w
      ON p.txn_date IS NULL OR (p.txn_date >= w.start_ts AND p.txn_date < w.as_of)
    WHERE p.customer_id IS NOT NULL
),
feat AS (
    SELECT as_of, customer_id, max(txn_date) AS last_purchase, count(txn_date) AS frequency,
           coalesce(sum(amount_usd), 0) AS mon_exact
    FROM scoped GROUP BY as_of, customer_id
),
scored AS (
    SELECT *, CAST(mon_exact AS DOUBLE) AS monetary,
           CAST(floor(date_diff('microsecond', last_purchase, as_of) / 86400000000.0) AS BIGINT) AS recency_days
    FROM feat WHERE frequency >= 1
),
schemes(q, champions, loyal, at_risk) AS (VALUES (4, 11, 9, 6), (5, 13, 10, 7), (10, 26, 19, 12)),
edges(q, edge) AS (
    SELECT 4, quantile_cont(recency_days, [0.25, 0.5, 0.75]) FROM scored
    UNION ALL SELECT 5, quantile_cont(recency_days, [0.2, 0.4, 0.6, 0.8]) FROM scored
    UNION ALL SELECT 10, quantile_cont(recency_days, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) FROM scored
),
ranks AS (
    SELECT customer_id, recency_days, count(*) OVER () AS n_rows,
           row_number() OVER (ORDER BY frequency, customer_id) AS f_rank,
           row_number() OVER (ORDER BY mon_exact, customer_id) AS m_rank
    FROM scored
),
totals AS (
    SELECT s.*, customer_id,
           q - len(list_filter(edge, lambda e: e < recency_days))
           + CASE WHEN n_rows = 1 THEN 1 ELSE greatest(1, ((f_rank - 1) * q + n_rows - 2) // (n_rows - 1)) END
           + CASE WHEN n_rows = 1 THEN 1 ELSE greatest(1, ((m_rank - 1) * q + n_rows - 2) // (n_rows - 1)) END AS total
    FROM ranks, schemes s JOIN edges USING (q)
)
-- Observed churn rate per segment under three scoring schemes.
SELECT q::INT AS score_buckets,
       CASE WHEN total >= champions THEN 'Champions' WHEN total >= loyal THEN 'Loyal'
            WHEN total >= at_risk THEN 'At-Risk' ELSE 'Lost' END AS segment,
       count(*)::BIGINT AS n_customers, sum(churned)::BIGINT AS n_churned, avg(churned::DOUBLE) AS churn_rate
FROM totals JOIN customers USING (customer_id) WHERE churned IS NOT NULL GROUP BY 1, 2
