WITH days AS $country_days
SELECT d.country, d.transaction_date, d.transactions,
       100 * d.accepted / d.transactions AS acceptance_rate_pct,
       (sum(e.transactions) FILTER (d.transaction_date - e.transaction_date < 7))::BIGINT AS transactions_7d,
       100 * sum(e.accepted) FILTER (d.transaction_date - e.transaction_date < 7) / transactions_7d
           AS acceptance_rate_7d_pct,
       sum(e.transactions)::BIGINT AS transactions_30d,
       100 * sum(e.accepted) / transactions_30d AS acceptance_rate_30d_pct
FROM days AS d
JOIN days AS e ON e.country IS NOT DISTINCT FROM d.country AND d.transaction_date - e.transaction_date BETWEEN 0 AND 29
GROUP BY 1, 2, 3, 4
