SELECT country, cvv_provided,
       count(*) AS transaction_count,
       count(*) FILTER (is_accepted) AS accepted_count,
       100 * avg(is_accepted::INT) AS acceptance_rate_pct
FROM $payment_transactions
GROUP BY ALL
ORDER BY ALL
