WITH spellings AS (
    SELECT DISTINCT external_ref, is_payment,
           translate(trim(external_ref, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS loose
    FROM (
        SELECT external_ref, true AS is_payment FROM acceptance_report
        UNION ALL SELECT external_ref, false FROM chargeback_report
    )
),
near AS (
    SELECT c.external_ref, count(*) AS near_matches, min(p.external_ref) AS suggested_ref
    FROM spellings AS c JOIN spellings AS p ON p.loose = c.loose AND p.is_payment AND NOT c.is_payment
    GROUP BY ALL
)
SELECT c.*, coalesce(near_matches, 0) AS near_matches, suggested_ref
FROM $stage_chargeback AS c
LEFT JOIN near USING (external_ref)
WHERE NOT EXISTS (FROM acceptance_report AS p WHERE p.external_ref = c.external_ref)
