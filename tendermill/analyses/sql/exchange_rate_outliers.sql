SELECT external_ref, transaction_date, currency, amount, rate,
       middle / 1000 AS day_median_rate, amount_usd, amount::DOUBLE / day_median_rate AS usd_at_median
FROM (
    SELECT *, (rate::DECIMAL(30, 3) * 1000)::BIGINT AS thousandths,
           median(thousandths) OVER (PARTITION BY transaction_date, quoted) AS middle
    FROM $foreign_rates
    WHERE rate > 0
)
WHERE quoted = currency AND 10 * abs(thousandths - middle) > middle
