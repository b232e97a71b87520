SELECT * FROM chargeback_report ANTI JOIN chargeback_updates USING (external_ref)
UNION ALL BY NAME
SELECT * EXCLUDE (delivered_at)
FROM chargeback_updates
WHERE external_ref IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY external_ref ORDER BY delivered_at DESC, update_id DESC) = 1
