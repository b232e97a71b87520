SELECT country, currency, COLUMNS('_transactions$'),
       gross AS total_gross_revenue_usd, net AS total_net_revenue_usd,
       charged_back AS total_chargeback_amount_usd, declined AS total_declined_amount_usd,
       COLUMNS('^avg_'), smallest AS min_accepted_amount_usd, largest AS max_accepted_amount_usd,
       COLUMNS('_pct$'), with_cvv AS transactions_with_cvv, cvv_rate AS cvv_acceptance_rate_pct,
       first_day AS first_transaction_date, last_day AS last_transaction_date
FROM $figures_by_mart
WHERE mart = 'country'
