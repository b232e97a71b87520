-- Each staged payment with its raw row in the struct `raw`.
WITH marked AS (SELECT r.*, r AS raw FROM acceptance_report AS r)
SELECT *, json_type(if(json_valid(exchange_rates), exchange_rates, 'null')) = 'OBJECT' AS has_rate_object
FROM (WITH acceptance_report AS (FROM marked) FROM $stage_acceptance)
