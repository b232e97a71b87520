SELECT transaction_date,
       count(*) AS total_transactions,
       count(*) FILTER (is_accepted) AS accepted_transactions,
       sum(net_revenue_usd) AS daily_net_revenue_usd,
       100 * accepted_transactions / total_transactions AS acceptance_rate_pct
FROM $payment_transactions
GROUP BY 1
QUALIFY max(transaction_date) OVER () - transaction_date <= 30
ORDER BY 1 DESC
