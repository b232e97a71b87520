SELECT external_ref,
       status IS NOT DISTINCT FROM 'TRUE' AS is_active,
       source,
       chargeback IS NOT DISTINCT FROM 'TRUE' AS is_chargeback
FROM chargeback_report
