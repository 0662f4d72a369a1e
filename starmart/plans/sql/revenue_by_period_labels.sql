SELECT CAST(ceil(month / 6.0) AS INTEGER) || ' semestre' AS half_year,
       CAST(ceil(month / 4.0) AS INTEGER) || ' trimestre ' AS quarter,
       CAST(sum(amount) AS DECIMAL(20,2)) AS amount
FROM fact_revenue
WHERE year = 2021 AND municipality_code IN (SELECT municipality_code FROM place_codes)
GROUP BY 1, 2
