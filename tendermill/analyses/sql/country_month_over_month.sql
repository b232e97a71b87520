WITH months AS (SELECT *, sum(revenue) OVER (PARTITION BY month_start) AS month_total FROM $country_months)
SELECT m.country, m.month_start,
       m.revenue AS net_revenue_usd,
       earlier.revenue AS previous_net_revenue_usd,
       if(earlier.revenue > 0, 100 * (m.revenue - earlier.revenue) / earlier.revenue, NULL) AS growth_pct,
       if(m.month_total > 0, 100 * m.revenue / m.month_total, NULL) AS share_pct,
       rank() OVER (PARTITION BY m.month_start ORDER BY round(m.revenue, 2) DESC) AS revenue_rank
FROM months AS m
LEFT JOIN months AS earlier
       ON earlier.country IS NOT DISTINCT FROM m.country AND earlier.month_start = m.month_start - INTERVAL 1 MONTH
