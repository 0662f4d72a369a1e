SELECT CAST(mes_referencia AS INTEGER) AS month,
       ['Janeiro', 'Fevereiro', 'Marco', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro',
        'Novembro', 'Dezembro'][m] AS month_name,
       CAST(ceil(m / 6.0) AS INTEGER) || ' semestre' AS half_year,
       CAST(ceil(m / 3.0) AS INTEGER) || ' bimestre' AS bimester,
       CAST(ceil(m / 4.0) AS INTEGER) || ' trimestre ' AS quarter,
       count(*) AS lines
FROM (SELECT CASE WHEN mes_referencia BETWEEN 1 AND 12 THEN mes_referencia END AS m, mes_referencia FROM revenue_lines)
GROUP BY mes_referencia, m
ORDER BY month NULLS FIRST
