WITH disputes AS (
    SELECT external_ref, min(delivered_at)::DATE AS disputed_on
    FROM chargeback_updates
    ANTI JOIN (FROM chargeback_report WHERE chargeback = 'TRUE') USING (external_ref)
    WHERE chargeback = 'TRUE'
    GROUP BY ALL
),
payments AS (
    SELECT external_ref, min(transaction_date) AS paid_on
    FROM (FROM $stage_acceptance UNION ALL BY NAME FROM $staged_messages)
    GROUP BY ALL
)
SELECT date_trunc('month', paid_on)::DATE AS payment_month,
       count(*) AS disputes,
       avg(disputed_on - paid_on) AS avg_delay_days,
       median(disputed_on - paid_on) AS median_delay_days,
       max(disputed_on - paid_on) AS max_delay_days
FROM disputes JOIN payments USING (external_ref)
WHERE paid_on IS NOT NULL
GROUP BY ALL
