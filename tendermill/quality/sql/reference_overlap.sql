WITH report_rows AS (
    SELECT external_ref, is_payment,
           CASE WHEN external_ref IS NULL THEN 'null_reference'
                WHEN bool_and(is_payment) OVER (PARTITION BY external_ref) THEN 'acceptance_only'
                WHEN bool_or(is_payment) OVER (PARTITION BY external_ref) THEN 'both'
                ELSE 'chargeback_only' END AS presence
    FROM (
        SELECT external_ref, true AS is_payment FROM acceptance_report
        UNION ALL SELECT external_ref, false FROM chargeback_report
    )
)
SELECT presence,
       count(DISTINCT external_ref) AS reference_count,
       count(*) FILTER (is_payment) AS acceptance_rows,
       count(*) FILTER (NOT is_payment) AS chargeback_rows
FROM (SELECT unnest(['both', 'acceptance_only', 'chargeback_only', 'null_reference']) AS presence)
LEFT JOIN report_rows USING (presence)
GROUP BY ALL
