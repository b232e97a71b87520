SELECT report, external_ref, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows
FROM (
    SELECT 'acceptance_report' AS report, *, count(*) AS copies FROM acceptance_report GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'chargeback_report' AS report, *, count(*) AS copies FROM chargeback_report GROUP BY ALL
)
WHERE external_ref IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
