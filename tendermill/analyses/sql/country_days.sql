SELECT country, transaction_date, count(*) AS transactions, count(*) FILTER (is_accepted) AS accepted
FROM $payment_transactions
WHERE transaction_date IS NOT NULL
GROUP BY ALL
