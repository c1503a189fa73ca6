-- One copy of each set of identical purchase rows.
SELECT DISTINCT customer_id, txn_date, amount_usd, recorded_at, receipt_ref FROM purchases
