SELECT day AS as_of_date,
       date_trunc('month', transaction_date)::DATE AS payment_month,
       count(*) AS total_transactions,
       count(*) FILTER (is_accepted) AS accepted_transactions,
       count(*) FILTER (is_chargeback) AS chargeback_transactions,
       count(*) FILTER (is_missing_chargeback_data) AS missing_chargeback_transactions,
       coalesce(sum(gross_revenue_usd), 0) AS gross_revenue_usd,
       coalesce(sum(net_revenue_usd), 0) AS net_revenue_usd
FROM $transactions_as_known
WHERE feed = 'chargeback'
GROUP BY ALL
