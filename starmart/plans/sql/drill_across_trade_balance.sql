SELECT CAST(e.year AS INTEGER) AS year, e.v AS exported, i.v AS imported, e.v - i.v AS balance
FROM (SELECT year, CAST(sum(fob_value) AS BIGINT) AS v FROM fact_export
      WHERE year IS NOT NULL AND municipality_code IN (SELECT municipality_code FROM place_codes) GROUP BY year) e
JOIN (SELECT year, CAST(sum(fob_value) AS BIGINT) AS v FROM fact_import
      WHERE year IS NOT NULL AND municipality_code IN (SELECT municipality_code FROM place_codes) GROUP BY year) i
  ON e.year = i.year
ORDER BY year
