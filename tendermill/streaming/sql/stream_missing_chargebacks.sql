WITH payments AS (
    SELECT external_ref, min(delivered_at) AS payment_delivered_at, payment_delivered_at + INTERVAL 72 HOURS AS deadline
    FROM acceptance_updates ANTI JOIN chargeback_report USING (external_ref)
    WHERE external_ref IS NOT NULL
    GROUP BY 1
),
records AS (SELECT external_ref, min(delivered_at) AS record_delivered_at FROM chargeback_updates GROUP BY 1),
clock AS (SELECT max(delivered_at) FROM (FROM acceptance_updates UNION ALL BY NAME FROM chargeback_updates))
SELECT external_ref, payment_delivered_at, record_delivered_at,
       CASE WHEN record_delivered_at IS NOT NULL THEN 'late'
            WHEN (FROM clock) > deadline THEN 'overdue'
            ELSE 'waiting' END AS outcome
FROM payments LEFT JOIN records USING (external_ref)
WHERE record_delivered_at IS NULL OR record_delivered_at > deadline
