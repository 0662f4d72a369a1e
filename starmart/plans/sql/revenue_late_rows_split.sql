SELECT ano_exercicio, mes_referencia, ds_municipio, ds_orgao, ds_categoria, ds_subcategoria, ds_fonte, ds_rubrica,
       ds_alinea, ds_subalinea, ds_fonte_recurso, ds_cd_aplicacao_fixo, vl_arrecadacao, published_at, days_late
FROM (SELECT *,
             CAST(floor((epoch_us(published_at)
                         - epoch_us(CAST(make_date(ano_exercicio, least(mes_referencia, 12), 1) + INTERVAL 1 MONTH
                                         AS TIMESTAMP))) / 86400000000.0) AS INTEGER) AS days_late
      FROM (SELECT *, CASE WHEN mes_referencia BETWEEN 1 AND 13 THEN mes_referencia END AS m FROM revenue_lines)
      WHERE m IS NOT NULL
      UNION ALL
      SELECT *, NULL AS days_late
      FROM (SELECT *, CASE WHEN mes_referencia BETWEEN 1 AND 13 THEN mes_referencia END AS m FROM revenue_lines)
      WHERE m IS NULL)
WHERE days_late IS NULL OR days_late > 90
