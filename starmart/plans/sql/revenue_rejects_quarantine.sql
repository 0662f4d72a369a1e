SELECT ano_exercicio, mes_referencia, ds_municipio, ds_orgao, ds_categoria, ds_subcategoria, ds_fonte, ds_rubrica,
       ds_alinea, ds_subalinea, ds_fonte_recurso, ds_cd_aplicacao_fixo, vl_arrecadacao, published_at,
       list_filter([CASE WHEN year IS NULL THEN 'calendar' END,
                    CASE WHEN municipality_code IS NULL THEN 'municipality' END], lambda x: x IS NOT NULL) AS reasons
FROM revenue_resolved
WHERE municipality_code IS NULL OR year IS NULL
