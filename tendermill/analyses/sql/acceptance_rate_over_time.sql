SELECT transaction_date,
       100 * count(*) FILTER (is_accepted) / count(*) AS acceptance_rate_pct,
       count(*) FILTER (is_accepted) AS accepted_transactions,
       count(*) FILTER (is_declined) AS declined_transactions,
       count(*) AS total_transactions
FROM $payment_transactions
GROUP BY ALL
ORDER BY 1 NULLS LAST
