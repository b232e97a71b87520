-- Every figure that any mart shows, at the grain of each of the three.
SELECT CASE grouping(transaction_date, country) WHEN 0 THEN 'summary' WHEN 1 THEN 'daily' ELSE 'country' END AS mart,
       transaction_date, country, currency,
       count(*) AS total_transactions,
       count(*) FILTER (is_accepted) AS accepted_transactions,
       count(*) FILTER (is_declined) AS declined_transactions,
       count(*) FILTER (is_chargeback) AS chargeback_transactions,
       sum(gross_revenue_usd) AS gross,
       sum(net_revenue_usd) AS net,
       sum(if(is_chargeback, amount_usd, 0)) AS charged_back,
       sum(if(is_declined, amount_usd, 0)) AS declined,
       avg(amount_usd) FILTER (is_accepted) AS avg_accepted_amount_usd,
       avg(amount_usd) AS avg_transaction_amount_usd,
       min(amount_usd) FILTER (is_accepted) AS smallest,
       max(amount_usd) FILTER (is_accepted) AS largest,
       100 * accepted_transactions / total_transactions AS acceptance_rate_pct,
       100 * declined_transactions / total_transactions AS decline_rate_pct,
       100 * chargeback_transactions / nullif(accepted_transactions, 0) AS chargeback_rate_pct,
       count(*) FILTER (cvv_provided) AS with_cvv,
       100 * avg(is_accepted::INT) FILTER (cvv_provided) AS cvv_rate,
       count(DISTINCT country) AS countries,
       count(DISTINCT currency) AS currencies,
       min(transaction_date) AS first_day,
       max(transaction_date) AS last_day
FROM $payment_transactions
GROUP BY GROUPING SETS ((transaction_date, country, currency), (transaction_date), (country, currency))
