-- The model built in full from the reports with all their updates.
WITH merged_payments AS (SELECT * EXCLUDE (update_id) FROM $merge_acceptance_updates),
merged_records AS (SELECT * EXCLUDE (update_id) FROM $merge_chargeback_updates)
SELECT * FROM (
    WITH acceptance_report AS (FROM merged_payments), chargeback_report AS (FROM merged_records)
    FROM $mart_country_metrics
)
