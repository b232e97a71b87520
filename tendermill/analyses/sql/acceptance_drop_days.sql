WITH days AS $country_days,
compared AS (
    SELECT d.*, coalesce(sum(e.transactions), 0)::BIGINT AS baseline_transactions, sum(e.accepted) / sum(e.transactions) AS p
    FROM days AS d
    LEFT JOIN days AS e
           ON e.country IS NOT DISTINCT FROM d.country AND d.transaction_date - e.transaction_date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT * EXCLUDE (p),
       100 * p AS baseline_rate_pct,
       if(baseline_transactions >= 30 AND p > 0 AND p < 1,
          round((accepted - transactions * p) / sqrt(transactions * p * (1 - p)), 6), NULL) AS z_score,
       coalesce(z_score < -3, false) AS is_drop
FROM compared
