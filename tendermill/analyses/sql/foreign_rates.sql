-- Each staged payment four times, once with its rate for each converted currency.
SELECT *, unnest(['EUR', 'GBP', 'CAD', 'MXN']) AS quoted, unnest([eur_rate, gbp_rate, cad_rate, mxn_rate]) AS rate
FROM $stage_acceptance
WHERE transaction_timestamp IS NOT NULL
