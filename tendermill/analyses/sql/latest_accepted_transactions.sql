SELECT external_ref, transaction_date, country, currency, state, amount_usd, is_chargeback,
       if(is_chargeback, 'Yes', 'No') AS has_chargeback
FROM $payment_transactions
WHERE is_accepted
ORDER BY transaction_date DESC NULLS LAST, amount_usd DESC NULLS LAST, external_ref, country, currency, is_chargeback
LIMIT 100
