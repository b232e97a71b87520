SELECT external_ref, transaction_timestamp, transaction_date, country, currency, state, amount_usd,
       true AS is_missing_chargeback_data,
       coalesce(note, 'Unknown State') AS transaction_status_note
FROM $stage_acceptance AS p
LEFT JOIN (
    -- The note on a payment without a chargeback record, by its state.
    VALUES ('ACCEPTED', 'Accepted - Missing Chargeback Data'), ('DECLINED', 'Declined - Missing Chargeback Data')
) AS notes (state, note) USING (state)
WHERE NOT EXISTS (FROM chargeback_report AS c WHERE c.external_ref = p.external_ref)
ORDER BY transaction_date DESC NULLS LAST, amount_usd DESC NULLS LAST
