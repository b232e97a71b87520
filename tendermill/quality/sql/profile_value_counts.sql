SELECT report, column_name, value,
       count(*) AS row_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY report, column_name) AS share_pct,
       min(transaction_date) AS first_date,
       max(transaction_date) AS last_date
FROM $raw_cells
WHERE column_name IN ('status', 'source', 'state', 'cvv_provided', 'country', 'currency', 'chargeback')
GROUP BY 1, 2, 3
