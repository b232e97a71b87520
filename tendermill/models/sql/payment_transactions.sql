SELECT p.*,
       c.is_chargeback AS raw_is_chargeback,
       c.is_chargeback IS TRUE AS is_chargeback,
       c.is_chargeback IS NULL AS is_missing_chargeback_data,
       p.state IS NOT DISTINCT FROM 'ACCEPTED' AS is_accepted,
       p.state IS NOT DISTINCT FROM 'DECLINED' AS is_declined,
       if(is_accepted AND c.is_chargeback IS NOT TRUE, p.amount_usd, 0) AS net_revenue_usd,
       if(is_accepted, p.amount_usd, 0) AS gross_revenue_usd
FROM $stage_acceptance AS p
LEFT JOIN $stage_chargeback AS c USING (external_ref)
