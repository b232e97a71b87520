WITH states AS (
    SELECT step, day, feed, external_ref, coalesce(sum(net_revenue_usd), 0) AS revenue, bool_or(is_chargeback) AS disputed
    FROM $transactions_as_known
    WHERE external_ref IS NOT NULL
    GROUP BY ALL
)
SELECT later.day AS posting_date, later.external_ref, later.feed,
       CASE WHEN later.feed = 'acceptance' THEN if(earlier.step IS NULL, 'new_payment', 'correction')
            WHEN later.disputed THEN 'chargeback'
            WHEN earlier.disputed THEN 'reversal'
            ELSE 'repeats_removed' END AS reason,
       coalesce(earlier.revenue, 0) AS old_net_revenue_usd,
       later.revenue AS new_net_revenue_usd
FROM states AS later
LEFT JOIN states AS earlier ON earlier.external_ref = later.external_ref AND earlier.step = later.step - 1
WHERE later.step > 0 AND abs(later.revenue - coalesce(earlier.revenue, 0)) > 0.0001
