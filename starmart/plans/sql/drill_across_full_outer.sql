SELECT CAST(coalesce(e.year, i.year) AS INTEGER) AS year,
       coalesce(e.v, 0) AS exported, coalesce(i.v, 0) AS imported, coalesce(e.v, 0) - coalesce(i.v, 0) AS balance
FROM (SELECT year, CAST(sum(fob_value) AS BIGINT) AS v FROM fact_export
      WHERE year IS NOT NULL AND municipality_code IN (SELECT municipality_code FROM place_codes) GROUP BY year) e
FULL OUTER JOIN (SELECT year, CAST(sum(fob_value) AS BIGINT) AS v FROM fact_import
      WHERE year IS NOT NULL AND municipality_code IN (SELECT municipality_code FROM place_codes) GROUP BY year) i
  ON e.year = i.year
ORDER BY year
