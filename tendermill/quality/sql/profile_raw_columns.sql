WITH report_columns AS (
    SELECT 'acceptance_report' AS report, column_name FROM (DESCRIBE acceptance_report)
    UNION ALL SELECT 'chargeback_report', column_name FROM (DESCRIBE chargeback_report)
)
SELECT report, column_name,
       count(cell.report) AS row_count,
       count(cell.report) - count(value) AS null_count,
       count(*) FILTER (value = '') AS empty_count,
       count(DISTINCT value) AS distinct_count,
       min(length(value)) AS min_length,
       max(length(value)) AS max_length,
       count(value) FILTER (
           CASE WHEN column_name = 'date_time' THEN transaction_date IS NULL
                WHEN column_name = 'amount' THEN staged_amount IS NULL
                WHEN column_name = 'rates' THEN NOT has_rate_object
                WHEN column_name IN ('status', 'cvv_provided', 'chargeback') THEN value NOT IN ('TRUE', 'FALSE') END
       ) AS unreadable_count
FROM report_columns LEFT JOIN $raw_cells AS cell USING (report, column_name)
GROUP BY ALL
