SELECT transaction_date, country, currency,
       count(*) AS total_transactions,
       count(*) FILTER (is_accepted) AS accepted_transactions,
       sum(gross_revenue_usd) AS gross_revenue_usd,
       sum(net_revenue_usd) AS net_revenue_usd,
       100 * accepted_transactions / total_transactions AS acceptance_rate_pct
FROM $payment_transactions
WHERE transaction_year = 2019 AND transaction_month = 1
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3
