SELECT country,
       row_number() OVER (PARTITION BY country ORDER BY amount_usd DESC, external_ref, transaction_timestamp) AS place,
       external_ref, transaction_timestamp, amount_usd,
       sum(amount_usd) OVER (PARTITION BY country) AS country_chargeback_usd
FROM $payment_transactions
WHERE is_chargeback AND amount_usd IS NOT NULL
QUALIFY place <= 5
