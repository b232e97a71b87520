SELECT country, currency, chargeback_transactions, net AS total_net_revenue_usd, chargeback_rate_pct
FROM $figures_by_mart
WHERE mart = 'country' AND chargeback_transactions > 0
ORDER BY chargeback_rate_pct DESC NULLS LAST, country, currency
LIMIT 10
