WITH observations AS (
    SELECT external_ref, NULL::TIMESTAMP AS seen_at, bool_or(is_chargeback) AS flag FROM $stage_chargeback GROUP BY ALL
    UNION ALL
    SELECT external_ref, delivered_at, arg_max(chargeback IS NOT DISTINCT FROM 'TRUE', update_id)
    FROM chargeback_updates
    GROUP BY ALL
),
changes AS (
    SELECT * FROM observations
    WHERE external_ref IS NOT NULL
    QUALIFY flag IS DISTINCT FROM lag(flag) OVER (PARTITION BY external_ref ORDER BY seen_at NULLS FIRST)
)
SELECT external_ref,
       row_number() OVER in_order AS version,
       flag AS is_chargeback,
       seen_at AS valid_from,
       lead(seen_at) OVER in_order AS valid_to,
       lead(flag) OVER in_order IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY external_ref ORDER BY seen_at NULLS FIRST)
