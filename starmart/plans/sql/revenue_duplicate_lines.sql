SELECT ano_exercicio, mes_referencia, ds_municipio, ds_orgao, ds_categoria, ds_subcategoria, ds_fonte, ds_rubrica,
       ds_alinea, ds_subalinea, ds_fonte_recurso, ds_cd_aplicacao_fixo, vl_arrecadacao, published_at,
       count(*) AS copies
FROM revenue_lines
GROUP BY ALL
HAVING count(*) >= 2
