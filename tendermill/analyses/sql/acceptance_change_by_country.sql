WITH later AS (SELECT *, transactions / sum(transactions) OVER (PARTITION BY month_start) AS share FROM $country_months),
earlier AS (SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM later),
effects AS (
    SELECT coalesce(l.month_start, e.month_start) AS month_start,
           coalesce(l.country, e.country) AS country,
           coalesce(l.transactions, 0) AS transactions,
           coalesce(e.transactions, 0) AS previous_transactions,
           (coalesce(l.share, 0) - coalesce(e.share, 0)) * coalesce(e.rate, l.rate) AS mix_effect_points,
           coalesce(l.share, 0) * (coalesce(l.rate, e.rate) - coalesce(e.rate, l.rate)) AS rate_effect_points
    FROM later AS l
    FULL JOIN earlier AS e ON e.month_start = l.month_start AND e.country IS NOT DISTINCT FROM l.country
)
SELECT * FROM effects
WHERE month_start IN (SELECT month_start FROM later INTERSECT SELECT month_start FROM earlier)
