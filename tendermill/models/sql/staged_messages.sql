-- Each message of the payment feed once, typed, with its update_id and delivered_at.
WITH acceptance_report AS (SELECT DISTINCT * FROM acceptance_updates)
SELECT * FROM $stage_acceptance
