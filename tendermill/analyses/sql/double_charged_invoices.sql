WITH movements AS (
    SELECT country, ref, external_ref, amount > 0 AS is_charge,
           min(transaction_timestamp) AS moved_at, max(abs(amount_usd)) AS usd
    FROM $stage_acceptance
    WHERE state = 'ACCEPTED' AND ref <> '' AND external_ref IS NOT NULL AND amount <> 0
    GROUP BY ALL
),
invoices AS (
    SELECT country, ref,
           count(*) FILTER (is_charge) AS charges,
           count(*) FILTER (is_charge AND usd IS NULL) AS unpriced_charges,
           min(moved_at) FILTER (is_charge) AS first_charged_at,
           max(moved_at) FILTER (is_charge) AS last_charged_at,
           if(unpriced_charges = 0, sum(usd) FILTER (is_charge), NULL) AS charged_usd,
           charged_usd - max(usd) FILTER (is_charge) AS excess_usd,
           if(bool_or(NOT is_charge AND usd IS NULL), NULL, sum(if(is_charge, 0, usd))) AS credited_usd
    FROM movements
    GROUP BY country, ref
)
SELECT *, if(excess_usd < credited_usd, 0, excess_usd - credited_usd) AS outstanding_usd
FROM invoices
WHERE charges > 1
