WITH payments AS (
    SELECT currency, amount_usd,
           try_cast(json_extract_string(if(json_valid(exchange_rates), exchange_rates, NULL), '/' || currency) AS DOUBLE)
               AS quote,
           amount::DOUBLE / CASE WHEN currency = 'USD' THEN 1 WHEN quote > 0 AND isfinite(quote) THEN quote END AS precise,
           precise IS NOT NULL AND amount_usd IS NOT NULL AS comparable
    FROM $stage_acceptance
)
SELECT currency,
       count(*) AS payments,
       count(*) FILTER (comparable) AS comparable_payments,
       sum(amount_usd) FILTER (comparable) AS reported_usd,
       sum(precise) FILTER (comparable) AS precise_usd,
       reported_usd / nullif(precise_usd, 0) AS reported_to_precise
FROM payments
GROUP BY currency
