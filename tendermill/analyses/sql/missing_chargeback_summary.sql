SELECT count(*) AS total_transactions,
       count(*) FILTER (is_missing_chargeback_data) AS missing_transactions,
       100 * avg(is_missing_chargeback_data::INT) AS missing_pct
FROM $payment_transactions
