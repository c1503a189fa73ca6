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
edges AS (
    SELECT as_of, quantile_cont(recency_days, [0.2, 0.4, 0.6, 0.8]) AS q FROM scored GROUP BY as_of
),
ranks AS (
    SELECT s.*, e.q,
           count(*) OVER (PARTITION BY s.as_of) AS n_rows,
           row_number() OVER (PARTITION BY s.as_of ORDER BY s.frequency, s.customer_id) AS f_rank,
           row_number() OVER (PARTITION BY s.as_of ORDER BY s.mon_exact, s.customer_id) AS m_rank
    FROM scored s JOIN edges e USING (as_of)
),
scores AS (
    SELECT *,
           CAST(5 - ((q[1] < recency_days)::INT + (q[2] < recency_days)::INT
                   + (q[3] < recency_days)::INT + (q[4] < recency_days)::INT) AS INT) AS R_score,
           CAST(CASE WHEN n_rows = 1 THEN 1 ELSE greatest(1, ((f_rank - 1) * 5 + n_rows - 2) // (n_rows - 1)) END AS INT) AS F_score,
           CAST(CASE WHEN n_rows = 1 THEN 1 ELSE greatest(1, ((m_rank - 1) * 5 + n_rows - 2) // (n_rows - 1)) END AS INT) AS M_score
    FROM ranks
),
segs AS (
    SELECT as_of, customer_id, last_purchase, frequency, monetary, recency_days, R_score, F_score, M_score,
           CAST(R_score + F_score + M_score AS INT) AS RFM_total,
           CASE WHEN R_score + F_score + M_score >= 13 THEN 'Champions'
                WHEN R_score + F_score + M_score >= 10 THEN 'Loyal'
                WHEN R_score + F_score + M_score >= 7 THEN 'At-Risk'
                ELSE 'Lost' END AS segment,
           mon_exact
    FROM scores
),
est AS (
    SELECT customer_id, churn_probability FROM churn_estimates
    WHERE churn_probability IS NOT NULL AND churn_probability >= 0 AND churn_probability <= 1
),
params(discount, margin) AS (SELECT d::DOUBLE, m::DOUBLE FROM (VALUES (0.12)) a(d) CROSS JOIN (VALUES (0.28)) b(m)),
base AS (
    SELECT p.discount, p.margin, s.customer_id, s.monetary, e.churn_probability, s.segment, s.recency_days,
           s.monetary * (12.0::DOUBLE / 18.0::DOUBLE) AS annual_spend,
           1.0::DOUBLE - e.churn_probability AS retention_rate
    FROM segs s JOIN est e USING (customer_id) CROSS JOIN params p
),
clv AS (
    SELECT *, p_margin_clv AS clv_usd FROM (
        SELECT *, margin * annual_spend * retention_rate
                  / greatest(1.0::DOUBLE + discount - retention_rate, 0.01::DOUBLE) AS p_margin_clv
        FROM base)
),
valued AS (
    SELECT *, CAST(CASE WHEN churn_probability >= 0.5 THEN 1 ELSE 0 END AS INT) AS churn_predicted,
           CAST(CASE WHEN nv = 1 THEN 1 ELSE greatest(1, ((vr - 1) * 10 + nv - 2) // (nv - 1)) END AS INT) AS clv_decile
    FROM (SELECT *, row_number() OVER (PARTITION BY discount, margin ORDER BY clv_usd, customer_id) AS vr,
                 count(*) OVER (PARTITION BY discount, margin) AS nv FROM clv)
)
-- Customers predicted to churn.
SELECT customer_id, monetary, churn_probability, annual_spend, retention_rate, clv_usd, churn_predicted, clv_decile FROM valued WHERE churn_predicted = 1
