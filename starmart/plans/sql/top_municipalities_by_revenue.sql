SELECT year, rank, municipality_code, municipality_name, amount
FROM (SELECT CAST(year AS INTEGER) AS year,
             CAST(row_number() OVER (PARTITION BY year ORDER BY amount DESC NULLS LAST, municipality_code) AS INTEGER)
                 AS rank,
             municipality_code, municipality_name, amount
      FROM (SELECT f.year, f.municipality_code, m.municipality_name, CAST(sum(f.amount) AS DECIMAL(20,2)) AS amount
            FROM fact_revenue f JOIN dim_municipality m ON f.municipality_code = m.municipality_code
            GROUP BY f.year, f.municipality_code, m.municipality_name))
WHERE rank <= 10
