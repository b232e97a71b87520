SELECT external_ref, transaction_date, country, currency, amount, gross_revenue_usd, net_revenue_usd
FROM $payment_transactions
WHERE net_revenue_usd > gross_revenue_usd
