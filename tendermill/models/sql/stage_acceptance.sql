-- The typed acceptance report. Columns beyond the report's own eleven are carried along.
WITH texts AS (
    SELECT *,
           regexp_extract(date_time,
               '^[\s\v]*(\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?)(Z|[+-]\d\d(:?\d\d)?)?[\s\v]*$',
               1) AS clock_text,
           list_transform(
               [amount] || [json_extract_string(if(json_valid(rates), rates, NULL), code)
                            FOR code IN ['USD', 'EUR', 'GBP', 'CAD', 'MXN']],
               lambda text: regexp_extract(text, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1)
           ) AS numbers
    FROM acceptance_report
),
typed AS (
    SELECT * EXCLUDE (status, date_time, rates, clock_text, numbers)
             REPLACE (cvv_provided IS NOT DISTINCT FROM 'TRUE' AS cvv_provided,
                      try_cast(numbers[1] AS DECIMAL(18, 2)) AS amount),
           status IS NOT DISTINCT FROM 'TRUE' AS is_active,
           try_cast(if(clock_text < '0001', NULL, clock_text) AS TIMESTAMP) AS transaction_timestamp,
           rates AS exchange_rates,
           try_cast(numbers[2:] AS DECIMAL(18, 3)[]) AS rate
    FROM texts
)
SELECT * EXCLUDE (rate),
       transaction_timestamp::DATE AS transaction_date,
       year(transaction_timestamp) AS transaction_year,
       month(transaction_timestamp) AS transaction_month,
       dayofweek(transaction_timestamp) AS transaction_day_of_week,
       rate[1] AS usd_rate, rate[2] AS eur_rate, rate[3] AS gbp_rate, rate[4] AS cad_rate, rate[5] AS mxn_rate,
       amount::DOUBLE / nullif(if(currency = 'USD', 1,
           rate[coalesce(list_position(['USD', 'EUR', 'GBP', 'CAD', 'MXN'], currency), 1)])::DOUBLE, 0) AS amount_usd
FROM typed
