SELECT country,
       date_trunc('hour', transaction_timestamp) - to_hours(hour(transaction_timestamp) % 6 + earlier) AS window_start,
       window_start + INTERVAL 24 HOURS AS window_end,
       count(*) AS messages,
       count(*) FILTER (state = 'DECLINED') AS declined,
       100 * declined / messages AS decline_rate_pct,
       messages >= 10 AND declined > messages / 2 AS is_alert
FROM (SELECT *, unnest([0, 6, 12, 18]) AS earlier FROM $staged_messages)
WHERE transaction_timestamp IS NOT NULL
GROUP BY 1, 2
