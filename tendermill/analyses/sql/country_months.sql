SELECT country,
       date_trunc('month', transaction_date)::DATE AS month_start,
       count(*) AS transactions,
       100 * avg(is_accepted::INT) AS rate,
       coalesce(sum(net_revenue_usd), 0) AS revenue
FROM $payment_transactions
WHERE transaction_date IS NOT NULL
GROUP BY ALL
