SELECT level, code, label, count(*) AS lines, CAST(min(y) AS INTEGER) AS first_year,
       CAST(max(y) AS INTEGER) AS last_year
FROM (SELECT l.level, l.y,
             CASE WHEN strpos(l.t, ' - ') > 0 THEN substr(l.t, 1, strpos(l.t, ' - ') - 1) ELSE l.t END AS code,
             CASE WHEN strpos(l.t, ' - ') > 0 THEN substr(l.t, strpos(l.t, ' - ') + 3) END AS label
      FROM (SELECT 'category' AS level, ds_categoria AS t, ano_exercicio AS y FROM revenue_lines
            UNION ALL SELECT 'subcategory', ds_subcategoria, ano_exercicio FROM revenue_lines
            UNION ALL SELECT 'origin', ds_fonte, ano_exercicio FROM revenue_lines
            UNION ALL SELECT 'rubric', ds_rubrica, ano_exercicio FROM revenue_lines
            UNION ALL SELECT 'item', ds_alinea, ano_exercicio FROM revenue_lines
            UNION ALL SELECT 'subitem', ds_subalinea, ano_exercicio FROM revenue_lines
            UNION ALL SELECT 'fund', ds_fonte_recurso, ano_exercicio FROM revenue_lines
            UNION ALL SELECT 'earmark', ds_cd_aplicacao_fixo, ano_exercicio FROM revenue_lines) l
      WHERE l.t IS NOT NULL) s
WHERE (level, code) IN (
    SELECT level, code FROM (SELECT DISTINCT l2.level,
               CASE WHEN strpos(l2.t, ' - ') > 0 THEN substr(l2.t, 1, strpos(l2.t, ' - ') - 1) ELSE l2.t END AS code,
               CASE WHEN strpos(l2.t, ' - ') > 0 THEN substr(l2.t, strpos(l2.t, ' - ') + 3) END AS label
           FROM (SELECT 'category' AS level, ds_categoria AS t FROM revenue_lines
                 UNION ALL SELECT 'subcategory', ds_subcategoria FROM revenue_lines
                 UNION ALL SELECT 'origin', ds_fonte FROM revenue_lines
                 UNION ALL SELECT 'rubric', ds_rubrica FROM revenue_lines
                 UNION ALL SELECT 'item', ds_alinea FROM revenue_lines
                 UNION ALL SELECT 'subitem', ds_subalinea FROM revenue_lines
                 UNION ALL SELECT 'fund', ds_fonte_recurso FROM revenue_lines
                 UNION ALL SELECT 'earmark', ds_cd_aplicacao_fixo FROM revenue_lines) l2
           WHERE l2.t IS NOT NULL)
    GROUP BY level, code HAVING count(*) >= 2)
GROUP BY level, code, label
