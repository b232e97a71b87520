SELECT currency,
       count(country) AS countries_count,
       sum(total_transactions)::BIGINT AS total_transactions,
       sum(accepted_transactions)::BIGINT AS total_accepted,
       sum(net) AS total_revenue,
       avg(acceptance_rate_pct) AS avg_acceptance_rate,
       avg(chargeback_rate_pct) AS avg_chargeback_rate
FROM $figures_by_mart
WHERE mart = 'country'
GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST
