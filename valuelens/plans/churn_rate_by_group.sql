-- Observed churn rate per cleaned region and channel over the whole register.
SELECT CASE WHEN lower(regexp_replace(regexp_replace(replace(region, chr(160), ' '), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) = 'southeast asia' THEN 'Southeast Asia' WHEN lower(regexp_replace(regexp_replace(replace(region, chr(160), ' '), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) = 'east asia' THEN 'East Asia' WHEN lower(regexp_replace(regexp_replace(replace(region, chr(160), ' '), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) = 'south asia' THEN 'South Asia' ELSE 'Unknown' END AS region,
       CASE WHEN lower(regexp_replace(regexp_replace(replace(channel, chr(160), ' '), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) = 'mobile app' THEN 'Mobile App' WHEN lower(regexp_replace(regexp_replace(replace(channel, chr(160), ' '), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) = 'web' THEN 'Web' WHEN lower(regexp_replace(regexp_replace(replace(channel, chr(160), ' '), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) = 'in-store' THEN 'In-Store' ELSE 'Unknown' END AS channel,
       count(*)::BIGINT AS n_customers, count(churned)::BIGINT AS n_labelled, avg(churned::DOUBLE) AS churn_rate
FROM customers GROUP BY 1, 2
