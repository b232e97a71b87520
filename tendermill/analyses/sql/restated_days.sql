SELECT coalesce(o.transaction_date, n.transaction_date) AS transaction_date,
       CASE WHEN o.total_transactions IS NULL THEN 'added'
            WHEN n.total_transactions IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       o.total_transactions AS old_transactions, n.total_transactions AS new_transactions,
       o.accepted_transactions AS old_accepted, n.accepted_transactions AS new_accepted,
       o.chargeback_transactions AS old_chargebacks, n.chargeback_transactions AS new_chargebacks,
       o.revenue AS old_net_revenue_usd, n.revenue AS new_net_revenue_usd
FROM (SELECT *, coalesce(daily_net_revenue_usd, 0) AS revenue FROM $mart_daily_metrics) AS o
FULL JOIN (SELECT *, coalesce(daily_net_revenue_usd, 0) AS revenue FROM $incremental_daily_metrics) AS n
       ON o.transaction_date IS NOT DISTINCT FROM n.transaction_date
WHERE (old_transactions, old_accepted, old_chargebacks) IS DISTINCT FROM (new_transactions, new_accepted, new_chargebacks)
   OR abs(o.revenue - n.revenue) > 0.005
