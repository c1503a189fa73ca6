-- AUC of the outside churn estimates against the observed label (ties count half).
WITH j AS (
    SELECT c.churned AS y, e.churn_probability AS p FROM customers c JOIN churn_estimates e USING (customer_id)
    WHERE c.churned IS NOT NULL AND e.churn_probability IS NOT NULL
),
pos AS (SELECT p FROM j WHERE y = 1), neg AS (SELECT p FROM j WHERE y = 0),
pairs AS (SELECT sum(CASE WHEN pos.p > neg.p THEN 1.0 WHEN pos.p = neg.p THEN 0.5 ELSE 0.0 END) AS s FROM pos, neg)
SELECT CASE WHEN (SELECT count(*) FROM pos) = 0 OR (SELECT count(*) FROM neg) = 0 THEN NULL
            ELSE (SELECT s FROM pairs)::DOUBLE / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg))::DOUBLE END AS auc_roc,
       (SELECT count(*) FROM j)::BIGINT AS n, (SELECT count(*) FROM pos)::BIGINT AS n_churned
