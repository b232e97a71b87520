SELECT transaction_date, COLUMNS('_transactions$'),
       gross AS daily_gross_revenue_usd, net AS daily_net_revenue_usd, charged_back AS daily_chargeback_amount_usd,
       COLUMNS('^avg_'), COLUMNS('_pct$'),
       countries AS unique_countries, currencies AS unique_currencies
FROM $figures_by_mart
WHERE mart = 'daily'
