-- One row per cell of both raw reports, with what staging made of the cell's row.
SELECT 'acceptance_report' AS report, *
FROM (SELECT raw.*, transaction_date, p.amount AS staged_amount, has_rate_object FROM $raw_beside_staged AS p)
UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (external_ref, status, source, ref, date_time, state, cvv_provided, amount, country, currency, rates)
)
UNION ALL BY NAME
SELECT 'chargeback_report' AS report, *
FROM chargeback_report UNPIVOT INCLUDE NULLS (value FOR column_name IN (external_ref, status, source, chargeback))
