WITH rates AS $foreign_rates,
donors AS (SELECT quoted, transaction_timestamp AS seen_at, min(rate) AS rate FROM rates WHERE rate > 0 GROUP BY ALL),
gaps AS (SELECT * FROM rates WHERE quoted = currency AND amount IS NOT NULL AND amount_usd IS NULL)
SELECT external_ref, transaction_timestamp, currency, amount,
       seen_at AS rate_timestamp, donors.rate, amount::DOUBLE / donors.rate::DOUBLE AS repaired_amount_usd
FROM gaps
ASOF LEFT JOIN donors ON donors.quoted = gaps.currency AND gaps.transaction_timestamp >= donors.seen_at
