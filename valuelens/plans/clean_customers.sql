-- The register with canonical region and channel labels.
SELECT customer_id, loyalty_score, churned,
       CASE WHEN lower(regexp_replace(regexp_replace(replace(region, chr(160), ' '), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) = 'southeast asia' THEN 'Southeast Asia' WHEN lower(regexp_replace(regexp_replace(replace(region, chr(160), ' '), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) = 'east asia' THEN 'East Asia' WHEN lower(regexp_replace(regexp_replace(replace(region, chr(160), ' '), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) = 'south asia' THEN 'South Asia' ELSE NULL END AS region,
       CASE WHEN lower(regexp_replace(regexp_replace(replace(channel, chr(160), ' '), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) = 'mobile app' THEN 'Mobile App' WHEN lower(regexp_replace(regexp_replace(replace(channel, chr(160), ' '), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) = 'web' THEN 'Web' WHEN lower(regexp_replace(regexp_replace(replace(channel, chr(160), ' '), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) = 'in-store' THEN 'In-Store' ELSE NULL END AS channel,
       signup_ts
FROM customers
