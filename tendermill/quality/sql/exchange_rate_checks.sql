SELECT currency,
       CASE WHEN NOT has_rate_object THEN 'unreadable_rates'
            WHEN place IS NULL THEN 'unsupported_currency'
            WHEN own_rate IS NULL THEN 'missing_rate'
            WHEN own_rate = 0 THEN 'zero_rate'
            WHEN own_rate < 0 THEN 'negative_rate'
            ELSE 'ok' END AS finding,
       count(*) AS payments,
       count(*) FILTER (amount_usd IS NULL) AS without_usd_amount
FROM (
    SELECT *, list_position(['USD', 'EUR', 'GBP', 'CAD', 'MXN'], currency) AS place,
           [usd_rate, eur_rate, gbp_rate, cad_rate, mxn_rate][place] AS own_rate
    FROM $raw_beside_staged
)
GROUP BY ALL
