SELECT 'fact_revenue' AS fact, count(*) AS input_rows,
       count(*) FILTER (WHERE municipality_code IS NOT NULL AND year IS NOT NULL) AS loaded_rows,
       count(*) FILTER (WHERE municipality_code IS NULL OR year IS NULL) AS rejected_rows,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS input_total,
       CAST(coalesce(sum(amount) FILTER (WHERE municipality_code IS NOT NULL AND year IS NOT NULL), 0)
            AS DECIMAL(38,2)) AS loaded_total,
       CAST(coalesce(sum(amount) FILTER (WHERE municipality_code IS NULL OR year IS NULL), 0)
            AS DECIMAL(38,2)) AS rejected_total
FROM revenue_resolved
UNION ALL
SELECT 'fact_' || flow, count(*), count(*), 0, CAST(coalesce(sum(vl_fob), 0) AS DECIMAL(38,2)),
       CAST(coalesce(sum(vl_fob), 0) AS DECIMAL(38,2)), CAST(0 AS DECIMAL(38,2))
FROM trade_lines
GROUP BY flow
