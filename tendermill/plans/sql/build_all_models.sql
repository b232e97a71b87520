WITH model_rows (model, transactions, net_revenue_usd) AS (
    SELECT 'stage_acceptance', NULL, NULL FROM acceptance_report
    UNION ALL SELECT 'stage_chargeback', NULL, NULL FROM chargeback_report
    UNION ALL SELECT 'payment_transactions', 1, net_revenue_usd FROM $payment_transactions
    UNION ALL SELECT 'mart_daily_metrics', total_transactions, daily_net_revenue_usd FROM $mart_daily_metrics
    UNION ALL SELECT 'mart_country_metrics', total_transactions, total_net_revenue_usd FROM $mart_country_metrics
    UNION ALL SELECT 'mart_payment_summary', total_transactions, net_revenue_usd FROM $mart_payment_summary
),
models AS (
    SELECT unnest(['stage_acceptance', 'stage_chargeback', 'payment_transactions',
                   'mart_daily_metrics', 'mart_country_metrics', 'mart_payment_summary']) AS model
)
SELECT model,
       if(model LIKE 'mart%', 'table', 'view') AS materialization,
       count(model_rows.model) AS row_count,
       if(model LIKE 'stage%', NULL, coalesce(sum(transactions), 0))::BIGINT AS total_transactions,
       if(model LIKE 'stage%', NULL, coalesce(sum(net_revenue_usd), 0)) AS net_revenue_usd
FROM models LEFT JOIN model_rows USING (model)
GROUP BY model
