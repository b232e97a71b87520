SELECT * FROM $incremental_payment_summary WHERE strftime(transaction_date, '%Y-%m') = '2019-09'
UNION ALL
SELECT * FROM $mart_payment_summary WHERE strftime(transaction_date, '%Y-%m') IS DISTINCT FROM '2019-09'
