SELECT date_trunc('hour', transaction_timestamp) AS hour_start,
       count(*) FILTER (timely) AS timely_messages,
       count(*) FILTER (NOT timely) AS late_messages,
       count(*) FILTER (timely AND state = 'ACCEPTED') AS accepted,
       count(*) FILTER (timely AND state = 'DECLINED') AS declined,
       coalesce(sum(amount_usd) FILTER (timely AND state = 'ACCEPTED'), 0) AS gross_revenue_usd,
       100 * accepted / nullif(timely_messages, 0) AS acceptance_rate_pct
FROM (SELECT *, delivered_at <= transaction_timestamp + INTERVAL 24 HOURS AS timely FROM $staged_messages)
WHERE transaction_timestamp IS NOT NULL
GROUP BY 1
