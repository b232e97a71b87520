SELECT CASE WHEN usd IS NULL THEN 'unknown'
            WHEN usd <= 0 THEN 'not_positive'
            WHEN usd < 1e2 THEN 'under_100'
            WHEN usd < 1e3 THEN 'under_1k'
            WHEN usd < 1e4 THEN 'under_10k'
            WHEN usd < 1e5 THEN 'under_100k'
            WHEN usd < 1e6 THEN 'under_1m'
            ELSE '1m_or_more' END AS band,
       cvv_provided,
       count(*) AS transactions,
       count(*) FILTER (is_accepted) AS accepted,
       count(*) FILTER (is_chargeback) AS chargebacks,
       coalesce(sum(amount_usd) FILTER (is_declined), 0) AS declined_amount_usd,
       100 * accepted / transactions AS acceptance_rate_pct,
       100 * chargebacks / nullif(accepted, 0) AS chargeback_rate_pct
FROM (SELECT *, round(amount_usd, 2) AS usd FROM $payment_transactions)
GROUP BY 1, 2
