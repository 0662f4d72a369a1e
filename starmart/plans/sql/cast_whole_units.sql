SELECT CAST(year AS INTEGER) AS year, CAST(trunc(sum(amount)) AS BIGINT) AS amount
FROM fact_revenue
GROUP BY year
ORDER BY year
