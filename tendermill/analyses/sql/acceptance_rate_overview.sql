SELECT count(*) AS day_count,
       min(transaction_date) AS first_date,
       max(transaction_date) AS last_date,
       avg(acceptance_rate_pct) AS avg_acceptance_rate_pct,
       min(acceptance_rate_pct) AS min_acceptance_rate_pct,
       max(acceptance_rate_pct) AS max_acceptance_rate_pct,
       avg(total_transactions) AS avg_transactions_per_day
FROM $acceptance_rate_over_time
WHERE transaction_date IS NOT NULL
