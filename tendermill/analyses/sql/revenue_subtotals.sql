SELECT ['currency', 'country', 'month', 'total'][1 + bit_count(grouping(month_start, country, currency))] AS level,
       month_start, country, currency,
       count(*) AS transactions,
       coalesce(sum(gross_revenue_usd), 0) AS gross_revenue_usd,
       coalesce(sum(net_revenue_usd), 0) AS net_revenue_usd,
       coalesce(sum(amount_usd) FILTER (is_accepted AND is_chargeback), 0) AS lost_revenue_usd
FROM (SELECT *, date_trunc('month', transaction_date)::DATE AS month_start FROM $payment_transactions)
GROUP BY ROLLUP (month_start, country, currency)
