SELECT transaction_date - (isodow(transaction_date) - 1)::INT AS week_start,
       sum(total_transactions)::BIGINT AS weekly_transactions,
       sum(accepted_transactions)::BIGINT AS weekly_accepted,
       sum(net) AS weekly_revenue,
       avg(acceptance_rate_pct) AS avg_acceptance_rate
FROM $figures_by_mart
WHERE mart = 'daily'
GROUP BY ALL
ORDER BY 1 DESC NULLS LAST
