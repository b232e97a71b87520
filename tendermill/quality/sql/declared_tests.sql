SELECT model, column_name, unnest(tests) AS test
FROM (
    VALUES ('stage_acceptance', 'external_ref', ['unique', 'not_null']),
           ('stage_acceptance', 'transaction_timestamp', ['not_null']),
           ('stage_acceptance', 'amount_usd', ['not_null']),
           ('stage_acceptance', 'state', ['accepted_values']),
           ('stage_chargeback', 'external_ref', ['unique', 'not_null']),
           ('payment_transactions', 'external_ref', ['unique', 'not_null']),
           ('mart_payment_summary', 'transaction_date', ['not_null']),
           ('mart_payment_summary', 'acceptance_rate_pct', ['accepted_range']),
           ('mart_country_metrics', 'country', ['not_null']),
           ('mart_country_metrics', 'acceptance_rate_pct', ['accepted_range']),
           ('mart_daily_metrics', 'transaction_date', ['unique', 'not_null'])
) AS declared (model, column_name, tests)
