SELECT external_ref, transaction_date, country, currency, state, amount_usd
FROM $payment_transactions
WHERE is_chargeback AND NOT is_accepted
