, sums AS (
    SELECT e.municipality_code, e.year, p.section_code, coalesce(sum(e.fob_value), 0) AS v
    FROM fact_export e JOIN dim_product p USING (heading_code)
    WHERE e.municipality_code IS NOT NULL AND e.year IS NOT NULL
    GROUP BY ALL
),
shares AS (
    SELECT *, v / nullif(CAST(sum(v) OVER (PARTITION BY municipality_code, year) AS DOUBLE), 0) AS share,
           sum(v) OVER (PARTITION BY year, section_code)
             / nullif(CAST(sum(v) OVER (PARTITION BY year) AS DOUBLE), 0) AS overall_share
    FROM sums
)
SELECT municipality_code, CAST(year AS INTEGER) AS year, section_code, CAST(v AS BIGINT) AS fob_value, share,
       overall_share, share / nullif(overall_share, 0) AS specialization
FROM shares
