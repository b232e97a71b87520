WITH bad_days AS (
    SELECT source, transaction_date AS day, count(*) AS n, count(*) FILTER (is_missing_chargeback_data) AS missing
    FROM $payment_transactions
    WHERE transaction_date IS NOT NULL
    GROUP BY ALL
    HAVING missing > n / 2
),
starts AS (SELECT *, lag(day) OVER (PARTITION BY source ORDER BY day) IS DISTINCT FROM day - 1 AS is_start FROM bad_days)
SELECT source, first_date, max(day) AS last_date, count(*) AS day_count,
       sum(n)::BIGINT AS transactions, sum(missing)::BIGINT AS missing_transactions
FROM (SELECT *, max(day) FILTER (is_start) OVER (PARTITION BY source ORDER BY day) AS first_date FROM starts)
GROUP BY ALL
