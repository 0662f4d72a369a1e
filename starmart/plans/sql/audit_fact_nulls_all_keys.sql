SELECT 'fact_revenue' AS fact, count(*) FILTER (WHERE amount IS NULL) AS null_rows,
       0 AS null_municipality_key, 0 AS null_calendar_key, CAST(NULL AS BIGINT) AS null_product_key,
       CAST(NULL AS BIGINT) AS null_country_key, 0 AS null_revenue_type_key, 0 AS null_funding_source_key,
       count(*) FILTER (WHERE amount IS NULL) AS null_measure
FROM fact_revenue
UNION ALL
SELECT 'fact_' || flow,
       count(*) FILTER (WHERE heading_code IS NULL OR country_code IS NULL OR year IS NULL
                        OR municipality_code IS NULL OR net_kg IS NULL OR fob_value IS NULL),
       count(*) FILTER (WHERE municipality_code IS NULL), count(*) FILTER (WHERE year IS NULL),
       count(*) FILTER (WHERE heading_code IS NULL), count(*) FILTER (WHERE country_code IS NULL),
       CAST(NULL AS BIGINT), CAST(NULL AS BIGINT),
       count(*) FILTER (WHERE net_kg IS NULL OR fob_value IS NULL)
FROM trade_resolved
GROUP BY flow
