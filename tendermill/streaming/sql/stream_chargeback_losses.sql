WITH latest AS (
    SELECT DISTINCT ON (external_ref) external_ref, chargeback
    FROM chargeback_updates
    ORDER BY external_ref, delivered_at DESC, update_id DESC
)
SELECT country, currency, count(*) AS disputed_payments, coalesce(sum(amount_usd), 0) AS lost_revenue_usd
FROM $stage_acceptance JOIN latest USING (external_ref)
WHERE state = 'ACCEPTED' AND chargeback = 'TRUE'
GROUP BY ALL
