-- The transactions rebuilt in full for every step: the reports alone (step 0), then each delivery day's
-- payment updates, then its chargeback updates.
WITH days AS (SELECT delivered_at::DATE AS day FROM acceptance_updates UNION SELECT delivered_at::DATE FROM chargeback_updates),
steps AS (
    SELECT 0 AS step, NULL::DATE AS day, 'chargeback' AS feed
    UNION ALL
    SELECT row_number() OVER (ORDER BY day, feed), day, feed
    FROM (SELECT day, unnest(['acceptance', 'chargeback']) AS feed FROM days)
),
new_payments AS (
    SELECT step, u.* EXCLUDE (update_id, delivered_at)
    FROM acceptance_updates AS u JOIN steps ON delivered_at::DATE <= day
    WHERE external_ref IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY step, external_ref ORDER BY delivered_at DESC, update_id DESC) = 1
),
new_records AS (
    SELECT step, u.* EXCLUDE (update_id, delivered_at)
    FROM chargeback_updates AS u JOIN steps ON delivered_at::DATE <= day - (feed = 'acceptance')::INT
    WHERE external_ref IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY step, external_ref ORDER BY delivered_at DESC, update_id DESC) = 1
),
payments AS (
    FROM (WITH acceptance_report AS (FROM new_payments) FROM $stage_acceptance)
    UNION ALL BY NAME
    FROM (SELECT unnest((SELECT list(step) FROM steps)) AS step, * FROM $stage_acceptance)
    ANTI JOIN new_payments USING (step, external_ref)
),
records AS (
    FROM new_records
    UNION ALL BY NAME
    FROM (SELECT unnest((SELECT list(step) FROM steps)) AS step, * FROM chargeback_report)
    ANTI JOIN new_records USING (step, external_ref)
)
SELECT p.step, day, feed, p.external_ref, transaction_date,
       state IS NOT DISTINCT FROM 'ACCEPTED' AS is_accepted,
       chargeback IS NOT DISTINCT FROM 'TRUE' AS is_chargeback,
       r.step IS NULL AS is_missing_chargeback_data,
       if(is_accepted, amount_usd, 0) AS gross_revenue_usd,
       if(is_accepted AND NOT is_chargeback, amount_usd, 0) AS net_revenue_usd
FROM payments AS p
JOIN steps ON steps.step = p.step
LEFT JOIN records AS r ON r.step = p.step AND r.external_ref = p.external_ref
