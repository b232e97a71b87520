WITH distinct_payments AS (SELECT DISTINCT * FROM acceptance_report),
distinct_records AS (SELECT DISTINCT * FROM chargeback_report),
kinds AS (
    SELECT 'raw' AS kind, country, 0 AS net_revenue_usd FROM acceptance_report
    UNION ALL SELECT 'all', country, net_revenue_usd FROM $payment_transactions
    UNION ALL SELECT 'distinct', country, net_revenue_usd FROM (
        WITH acceptance_report AS (FROM distinct_payments), chargeback_report AS (FROM distinct_records)
        FROM $payment_transactions
    )
)
SELECT country,
       count(*) FILTER (kind = 'raw') AS payment_rows,
       count(*) FILTER (kind = 'all') AS transactions,
       count(*) FILTER (kind = 'distinct') AS deduplicated_transactions,
       coalesce(sum(net_revenue_usd) FILTER (kind = 'all'), 0) AS net_revenue_usd,
       coalesce(sum(net_revenue_usd) FILTER (kind = 'distinct'), 0) AS deduplicated_net_revenue_usd
FROM kinds
GROUP BY ALL
