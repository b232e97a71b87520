SELECT *
FROM $staged_messages
WHERE external_ref IS NOT NULL AND transaction_timestamp IS NOT NULL AND amount_usd IS NOT NULL
  AND (state IS NULL OR state IN ('ACCEPTED', 'DECLINED'))
