-- Rows, late rows and the largest delay in days per purchase month.
SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE date_diff('microsecond', txn_date, recorded_at) > 172800000000)::BIGINT AS n_late,
       CAST(floor(max(date_diff('microsecond', txn_date, recorded_at)) / 86400000000.0) AS BIGINT) AS max_delay_days
FROM purchases WHERE txn_date IS NOT NULL GROUP BY 1
