SELECT transaction_date, country, currency, COLUMNS('_transactions$'),
       gross AS gross_revenue_usd, net AS net_revenue_usd, charged_back AS chargeback_amount_usd,
       COLUMNS('^avg_'), acceptance_rate_pct, chargeback_rate_pct
FROM $figures_by_mart
WHERE mart = 'summary'
