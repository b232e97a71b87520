WITH merged_payments AS $merge_acceptance_updates
SELECT country, currency,
       count(*) AS payments,
       count(*) FILTER (state = 'DECLINED') AS declined_payments,
       coalesce(sum(amount_usd) FILTER (state = 'DECLINED'), 0) AS declined_amount_usd,
       declined_amount_usd > 25e6 AS is_over_threshold
FROM (WITH acceptance_report AS (FROM merged_payments) FROM $stage_acceptance)
GROUP BY 1, 2
