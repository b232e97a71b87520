SELECT country, currency,
       sum(amount_usd) FILTER (is_declined) AS total_declined_amount_usd,
       count(*) FILTER (is_declined) AS declined_transactions,
       count(*) AS total_transactions,
       100 * declined_transactions / total_transactions AS decline_rate_pct,
       round(total_declined_amount_usd / 1e6, 2) AS declined_amount_millions
FROM $payment_transactions
GROUP BY 1, 2
HAVING total_declined_amount_usd > 25e6
ORDER BY 3 DESC
