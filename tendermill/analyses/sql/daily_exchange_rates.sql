WITH entries AS (
    SELECT transaction_date,
           unnest(json_keys(object)) AS quote_currency,
           try_cast(unnest(json_extract_string(object, '$.*')) AS DOUBLE) AS rate
    FROM (SELECT transaction_date, if(json_valid(exchange_rates), exchange_rates, NULL) AS object FROM $stage_acceptance)
    WHERE transaction_date IS NOT NULL AND json_type(object) = 'OBJECT'
)
SELECT transaction_date, quote_currency,
       count(*) AS quotes, min(rate) AS min_rate, median(rate) AS median_rate, max(rate) AS max_rate
FROM entries
WHERE rate > 0 AND isfinite(rate)
GROUP BY ALL
