-- Whether the whole report is refused or not, the readable payments are what stands published.
WITH screened AS (SELECT raw.* FROM $unreadable_values WHERE NOT (bad_time OR bad_amount OR bad_rates)),
models AS (FROM (WITH acceptance_report AS (FROM screened) FROM $build_all_models)),
runs (run, unreadable_times, unreadable_amounts, unreadable_rates) AS (
    SELECT 'screened', 0, 0, 0
    UNION ALL
    SELECT 'whole', unreadable_date_time, unreadable_amount, unreadable_rates FROM $unreadable_value_counts
)
SELECT * EXCLUDE (materialization), unreadable_times + unreadable_amounts + unreadable_rates = 0 AS published
FROM runs, models
