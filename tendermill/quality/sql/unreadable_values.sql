-- Each raw payment, and which of its values staging cannot read.
SELECT raw,
       raw.date_time IS NOT NULL AND transaction_timestamp IS NULL AS bad_time,
       raw.amount IS NOT NULL AND amount IS NULL AS bad_amount,
       raw.rates IS NOT NULL AND (
           NOT has_rate_object
           OR list_count(json_extract_string(if(has_rate_object, exchange_rates, NULL), ['USD', 'EUR', 'GBP', 'CAD', 'MXN']))
              > list_count([usd_rate, eur_rate, gbp_rate, cad_rate, mxn_rate])
       ) AS bad_rates
FROM $raw_beside_staged
