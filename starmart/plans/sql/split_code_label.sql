SELECT DISTINCT text,
       CASE WHEN strpos(text, ' - ') > 0 THEN substr(text, 1, strpos(text, ' - ') - 1) ELSE text END AS code,
       CASE WHEN strpos(text, ' - ') > 0 THEN substr(text, strpos(text, ' - ') + 3) END AS label
FROM (SELECT unnest([ds_categoria, ds_subcategoria, ds_fonte, ds_rubrica, ds_alinea, ds_subalinea, ds_fonte_recurso,
                     ds_cd_aplicacao_fixo]) AS text
      FROM revenue_lines)
