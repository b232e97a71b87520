WITH attempts AS (
    SELECT country, ref, state,
           epoch(transaction_timestamp
                 - min(transaction_timestamp) FILTER (state = 'DECLINED') OVER (PARTITION BY country, ref)) AS wait
    FROM $stage_acceptance
    WHERE transaction_timestamp IS NOT NULL AND ref <> ''
),
invoices AS (
    SELECT country,
           count(*) FILTER (wait > 0 AND wait <= 168 * 3600) AS retries,
           min(wait) FILTER (wait > 0 AND wait <= 168 * 3600 AND state = 'ACCEPTED') AS paid_after
    FROM attempts
    WHERE wait IS NOT NULL
    GROUP BY country, ref
)
SELECT country,
       count(*) AS declined_invoices,
       count(*) FILTER (retries > 0) AS retried_invoices,
       count(paid_after) AS recovered_invoices,
       100 * recovered_invoices / declined_invoices AS recovery_rate_pct,
       avg(paid_after) AS avg_seconds_to_recover
FROM invoices
GROUP BY country
