SELECT count(*) AS row_count,
       count(*) - count(raw.date_time) AS missing_date_time,
       count(*) FILTER (bad_time) AS unreadable_date_time,
       count(*) - count(raw.amount) AS missing_amount,
       count(*) FILTER (bad_amount) AS unreadable_amount,
       count(*) - count(raw.rates) AS missing_rates,
       count(*) FILTER (bad_rates) AS unreadable_rates
FROM $unreadable_values
