SELECT f.municipality_code, m.municipality_name, CAST(f.year AS INTEGER) AS year,
       CAST(sum(f.amount) AS DECIMAL(20,2)) AS amount, count(*) AS lines
FROM fact_revenue f JOIN dim_municipality m ON f.municipality_code = m.municipality_code
GROUP BY f.municipality_code, m.municipality_name, f.year
