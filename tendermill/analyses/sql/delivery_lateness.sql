WITH days AS (
    SELECT delivered_at::DATE AS delivery_date,
           count(*) AS messages,
           list_sort(list_filter(list(epoch(delivered_at - transaction_timestamp)), lambda x: x IS NOT NULL)) AS lags
    FROM $staged_messages
    GROUP BY 1
)
SELECT delivery_date, messages,
       (SELECT count(*) FROM acceptance_updates WHERE delivered_at::DATE = delivery_date) - messages AS redeliveries,
       messages - len(lags) AS without_time,
       len(list_filter(lags, lambda x: x > 86400)) AS late_messages,
       lags[ceil(len(lags) / 2)::BIGINT] AS median_lag_seconds,
       lags[ceil(95 * len(lags) / 100)::BIGINT] AS p95_lag_seconds,
       lags[-1] AS max_lag_seconds
FROM days
