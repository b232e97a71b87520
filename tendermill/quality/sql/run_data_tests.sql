SELECT model, column_name, test,
       if(test IN ('unique', 'accepted_values'), count(row_count), coalesce(sum(row_count), 0))::BIGINT AS failures,
       failures = 0 AS passed
FROM $declared_tests LEFT JOIN $data_test_failures USING (model, column_name, test)
GROUP BY 1, 2, 3
