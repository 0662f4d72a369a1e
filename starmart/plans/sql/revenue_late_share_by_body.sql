SELECT ds_orgao AS reporting_body, ano_exercicio AS year, count(*) AS lines,
       count(*) FILTER (WHERE days_late IS NULL OR days_late > 90) AS late_lines,
       CAST(count(*) FILTER (WHERE days_late IS NULL OR days_late > 90) AS DOUBLE) / count(*) AS late_share
FROM (SELECT *,
             CASE WHEN mes_referencia BETWEEN 1 AND 13 THEN
                 CAST(floor((epoch_us(published_at)
                             - epoch_us(CAST(make_date(ano_exercicio, least(mes_referencia, 12), 1) + INTERVAL 1 MONTH
                                             AS TIMESTAMP))) / 86400000000.0) AS INTEGER) END AS days_late
      FROM revenue_lines)
GROUP BY ds_orgao, ano_exercicio
