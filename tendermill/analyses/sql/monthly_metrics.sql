SELECT date_trunc('month', transaction_date)::DATE AS month_start,
       count(transaction_date) AS active_days,
       sum(total_transactions)::BIGINT AS monthly_transactions,
       sum(accepted_transactions)::BIGINT AS monthly_accepted,
       sum(chargeback_transactions)::BIGINT AS monthly_chargebacks,
       sum(net) AS monthly_revenue,
       avg(acceptance_rate_pct) AS avg_acceptance_rate,
       100 * monthly_accepted / monthly_transactions AS pooled_acceptance_rate
FROM $figures_by_mart
WHERE mart = 'daily'
GROUP BY 1
