SELECT DISTINCT ON (country) *
FROM (
    SELECT country,
           transaction_date AS crossed_on,
           sum(amount_usd) OVER so_far AS declined_usd_at_crossing,
           count(*) OVER so_far AS declines_at_crossing,
           sum(amount_usd) OVER (PARTITION BY country) AS total_declined_usd
    FROM $payment_transactions
    WHERE is_declined AND transaction_date IS NOT NULL AND amount_usd IS NOT NULL
    WINDOW so_far AS (PARTITION BY country ORDER BY transaction_date)
)
WHERE declined_usd_at_crossing > 25e6
ORDER BY country, crossed_on
