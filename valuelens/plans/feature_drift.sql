WITH windows(as_of, start_ts) AS (VALUES (TIMESTAMP '2024-12-31 00:00:00', TIMESTAMP '2023-06-30 00:00:00'), (TIMESTAMP '2025-06-28 00:00:00', TIMESTAMP '2023-12-28 00:00:00')),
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
long AS (
    UNPIVOT (
        SELECT as_of = TIMESTAMP '2024-12-31 00:00:00' AS baseline, recency_days::DOUBLE AS recency_days,
               frequency::DOUBLE AS frequency, monetary, R_score::DOUBLE AS R_score, F_score::DOUBLE AS F_score,
               M_score::DOUBLE AS M_score, RFM_total::DOUBLE AS RFM_total
        FROM segs SEMI JOIN customers USING (customer_id)
    ) ON recency_days, frequency, monetary, R_score, F_score, M_score, RFM_total INTO NAME feature VALUE x
),
shares AS (
    SELECT feature,
           count(*) FILTER (baseline) OVER up_to / nullif(count(*) FILTER (baseline) OVER whole, 0)::DOUBLE AS b,
           count(*) FILTER (NOT baseline) OVER up_to / nullif(count(*) FILTER (NOT baseline) OVER whole, 0)::DOUBLE AS c
    FROM long
    WINDOW up_to AS (PARTITION BY feature ORDER BY x), whole AS (PARTITION BY feature)
)
-- Means of each feature at both dates and the largest distance between its cumulative distributions.
SELECT feature, m.baseline_mean, m.current_mean, d.drift
FROM (VALUES ('recency_days'), ('frequency'), ('monetary'), ('R_score'), ('F_score'), ('M_score'), ('RFM_total')) f(feature)
LEFT JOIN (SELECT feature, avg(x) FILTER (baseline) AS baseline_mean, avg(x) FILTER (NOT baseline) AS current_mean
           FROM long GROUP BY feature) m USING (feature)
LEFT JOIN (SELECT feature, max(abs(b - c)) AS drift FROM shares GROUP BY feature) d USING (feature)
