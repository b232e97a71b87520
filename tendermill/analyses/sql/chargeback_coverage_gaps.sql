SELECT dimension, value,
       count(*) AS transactions,
       count(*) FILTER (is_missing_chargeback_data) AS missing_transactions,
       100 * avg(is_missing_chargeback_data::INT) AS missing_pct,
       coalesce(sum(net_revenue_usd) FILTER (is_missing_chargeback_data), 0) AS unverified_revenue_usd
FROM (
    SELECT *,
           unnest(['state', 'source', 'country', 'month']) AS dimension,
           unnest([state, source, country, strftime(transaction_date, '%Y-%m')]) AS value
    FROM $payment_transactions
)
GROUP BY ALL
