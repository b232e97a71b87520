SELECT *
FROM (
    SELECT raw.*,
           p.external_ref IS NULL AS null_reference,
           count(p.external_ref) OVER (PARTITION BY p.external_ref) > 1 AS repeated_reference,
           transaction_timestamp IS NULL AS no_timestamp,
           amount_usd IS NULL AS no_usd_amount,
           coalesce(p.state NOT IN ('ACCEPTED', 'DECLINED'), false) AS unexpected_state
    FROM $raw_beside_staged AS p
)
WHERE null_reference OR repeated_reference OR no_timestamp OR no_usd_amount OR unexpected_state
