SELECT CASE grouping(cat, sub, origin_code, rub)
           WHEN 0 THEN 'rubric' WHEN 1 THEN 'origin' WHEN 3 THEN 'subcategory' WHEN 7 THEN 'category'
           ELSE 'total' END AS level,
       cat AS category_code, sub AS subcategory_code, origin_code, rub AS rubric_code,
       CAST(sum(amount) AS DECIMAL(20,2)) AS amount
FROM (SELECT *,
             CASE WHEN strpos(ds_categoria, ' - ') > 0 THEN substr(ds_categoria, 1, strpos(ds_categoria, ' - ') - 1)
                  ELSE ds_categoria END AS cat,
             CASE WHEN strpos(ds_subcategoria, ' - ') > 0
                  THEN substr(ds_subcategoria, 1, strpos(ds_subcategoria, ' - ') - 1) ELSE ds_subcategoria END AS sub,
             CASE WHEN strpos(ds_rubrica, ' - ') > 0 THEN substr(ds_rubrica, 1, strpos(ds_rubrica, ' - ') - 1)
                  ELSE ds_rubrica END AS rub
      FROM fact_revenue WHERE year = 2021)
GROUP BY ROLLUP (cat, sub, origin_code, rub)
