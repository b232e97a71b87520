WITH payments AS $stage_acceptance,
summary AS $mart_payment_summary,
countries AS $mart_country_metrics,
cells (model, column_name, value) AS (
    SELECT 'stage_acceptance', 'external_ref', external_ref FROM payments
    UNION ALL SELECT 'stage_acceptance', 'transaction_timestamp', transaction_timestamp::TEXT FROM payments
    UNION ALL SELECT 'stage_acceptance', 'amount_usd', amount_usd::TEXT FROM payments
    UNION ALL SELECT 'stage_acceptance', 'state', state FROM payments
    UNION ALL SELECT 'stage_chargeback', 'external_ref', external_ref FROM chargeback_report
    UNION ALL SELECT 'payment_transactions', 'external_ref', external_ref FROM $payment_transactions
    UNION ALL SELECT 'mart_payment_summary', 'transaction_date', transaction_date::TEXT FROM summary
    UNION ALL SELECT 'mart_payment_summary', 'acceptance_rate_pct', acceptance_rate_pct::TEXT FROM summary
    UNION ALL SELECT 'mart_country_metrics', 'country', country FROM countries
    UNION ALL SELECT 'mart_country_metrics', 'acceptance_rate_pct', acceptance_rate_pct::TEXT FROM countries
    UNION ALL SELECT 'mart_daily_metrics', 'transaction_date', transaction_date::TEXT FROM $mart_daily_metrics
)
SELECT model, column_name, test, value, count(*) AS row_count
FROM cells JOIN $declared_tests USING (model, column_name)
GROUP BY ALL
HAVING CASE test WHEN 'unique' THEN count(value) > 1
                 WHEN 'not_null' THEN value IS NULL
                 WHEN 'accepted_values' THEN value NOT IN ('ACCEPTED', 'DECLINED')
                 ELSE try_cast(value AS DOUBLE) NOT BETWEEN 0 AND 100 END
