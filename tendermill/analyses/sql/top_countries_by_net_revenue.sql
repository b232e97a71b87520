SELECT country, currency, net AS total_net_revenue_usd, acceptance_rate_pct, chargeback_rate_pct
FROM $figures_by_mart
WHERE mart = 'country'
ORDER BY net DESC NULLS LAST, country, currency
LIMIT 10
