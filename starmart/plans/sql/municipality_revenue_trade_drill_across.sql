SELECT r.municipality_code, CAST(r.year AS INTEGER) AS year, r.revenue,
       coalesce(e.v, 0) AS exported, coalesce(i.v, 0) AS imported
FROM (SELECT municipality_code, year, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
      FROM fact_revenue GROUP BY municipality_code, year) r
LEFT JOIN (SELECT municipality_code, year, CAST(sum(fob_value) AS BIGINT) AS v FROM fact_export
           WHERE municipality_code IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2) e
  ON r.municipality_code = e.municipality_code AND r.year = e.year
LEFT JOIN (SELECT municipality_code, year, CAST(sum(fob_value) AS BIGINT) AS v FROM fact_import
           WHERE municipality_code IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2) i
  ON r.municipality_code = i.municipality_code AND r.year = i.year
