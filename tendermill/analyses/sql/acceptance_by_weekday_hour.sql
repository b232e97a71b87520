SELECT transaction_day_of_week,
       hour(transaction_timestamp) AS hour_of_day,
       count(*) AS transactions,
       count(*) FILTER (is_accepted) AS accepted,
       count(*) FILTER (is_chargeback) AS chargebacks,
       100 * accepted / transactions AS acceptance_rate_pct,
       100 * chargebacks / nullif(accepted, 0) AS chargeback_rate_pct
FROM $payment_transactions
WHERE transaction_timestamp IS NOT NULL
GROUP BY 1, 2
