-- The warehouse rebuilt by natural keys (DuckDB), for checking query results.
-- Raw tables are views under their own names.  Facts carry the codes their
-- keys stand for; amounts follow the decimal-comma reading rule.
WITH
feed_state AS (
    SELECT m.sg_uf AS state
    FROM revenue_lines r JOIN municipalities m ON r.ds_municipio = m.no_mun_min
    GROUP BY m.sg_uf
    ORDER BY count(*) DESC, m.sg_uf
    LIMIT 1
),
dim_municipality AS (
    SELECT m.co_mun_geo AS municipality_code, s.no_regiao AS region_name, m.sg_uf AS state_code,
           s.no_uf AS state_name, m.no_mun AS municipality_name, m.no_mun_min AS municipality_display_name
    FROM municipalities m JOIN states s ON m.sg_uf = s.sg_uf
),
dim_country AS (
    SELECT co_pais AS country_code, co_pais_isoa3 AS iso3, no_pais AS country_name, no_pais_ing AS country_name_en
    FROM countries
),
dim_product AS (
    SELECT co_sh4 AS heading_code, no_sh4_por AS heading_label, no_sh4_ing AS heading_label_en,
           co_sh2 AS chapter_code, no_sh2_por AS chapter_label, no_sh2_ing AS chapter_label_en,
           co_ncm_secrom AS section_code, no_sec_por AS section_label, no_sec_ing AS section_label_en
    FROM (SELECT *, row_number() OVER (PARTITION BY co_sh4 ORDER BY co_sh6) AS rn FROM products_sh)
    WHERE rn = 1
),
feed_places AS (
    SELECT municipality_display_name, min(municipality_code) AS municipality_code
    FROM dim_municipality
    WHERE state_code = (SELECT state FROM feed_state)
    GROUP BY municipality_display_name
),
place AS (
    SELECT m.municipality_name AS name, m.state_code AS state
    FROM revenue_lines r
    JOIN feed_places p ON r.ds_municipio = p.municipality_display_name
    JOIN dim_municipality m ON m.municipality_code = p.municipality_code
    GROUP BY m.municipality_name, m.state_code, m.municipality_code
    ORDER BY count(*) DESC, m.municipality_code
    LIMIT 1
),
place_codes AS (
    SELECT municipality_code FROM dim_municipality
    WHERE municipality_name = (SELECT name FROM place) AND state_code = (SELECT state FROM place)
),
revenue_parsed AS (
    SELECT r.*,
           CASE WHEN contains(r.vl_arrecadacao, ',')
                THEN replace(replace(r.vl_arrecadacao, '.', ''), ',', '.')
                ELSE r.vl_arrecadacao END AS norm_amount
    FROM revenue_lines r
),
revenue_resolved AS (
    SELECT r.*, p.municipality_code,
           CASE WHEN r.ano_exercicio BETWEEN 1900 AND 2100 AND r.mes_referencia BETWEEN 1 AND 12
                THEN r.ano_exercicio END AS year,
           CASE WHEN r.ano_exercicio BETWEEN 1900 AND 2100 AND r.mes_referencia BETWEEN 1 AND 12
                THEN r.mes_referencia END AS month,
           CASE WHEN regexp_full_match(r.norm_amount, '[+-]?[0-9]+(\.[0-9]{1,2})?')
                THEN TRY_CAST(r.norm_amount AS DECIMAL(20,2)) END AS amount,
           CASE WHEN strpos(r.ds_fonte, ' - ') > 0 THEN substr(r.ds_fonte, 1, strpos(r.ds_fonte, ' - ') - 1)
                ELSE r.ds_fonte END AS origin_code,
           CASE WHEN strpos(r.ds_fonte, ' - ') > 0 THEN substr(r.ds_fonte, strpos(r.ds_fonte, ' - ') + 3) END
                AS origin_label
    FROM revenue_parsed r
    LEFT JOIN feed_places p ON r.ds_municipio = p.municipality_display_name
),
fact_revenue AS (
    SELECT * FROM revenue_resolved WHERE municipality_code IS NOT NULL AND year IS NOT NULL
),
trade_lines AS (
    SELECT 'import' AS flow, * FROM trade_imports
    UNION ALL
    SELECT 'export' AS flow, * FROM trade_exports
),
trade_resolved AS (
    SELECT t.*, p.heading_code, c.country_code, m.municipality_code,
           CASE WHEN t.co_ano BETWEEN 1900 AND 2100 AND t.co_mes BETWEEN 1 AND 12 THEN t.co_ano END AS year,
           CASE WHEN t.co_ano BETWEEN 1900 AND 2100 AND t.co_mes BETWEEN 1 AND 12 THEN t.co_mes END AS month,
           t.kg_liquido AS net_kg, t.vl_fob AS fob_value
    FROM trade_lines t
    LEFT JOIN dim_product p ON p.heading_code =
        CASE WHEN regexp_full_match(t.sh4, '[0-9]+') AND length(t.sh4) < 4 THEN lpad(t.sh4, 4, '0') ELSE t.sh4 END
    LEFT JOIN dim_country c ON c.country_code =
        CASE WHEN regexp_full_match(t.co_pais, '[0-9]+') AND length(t.co_pais) < 3 THEN lpad(t.co_pais, 3, '0')
             ELSE t.co_pais END
    LEFT JOIN dim_municipality m ON m.municipality_code =
        CASE WHEN regexp_full_match(t.co_mun, '[0-9]+') AND length(t.co_mun) < 7 THEN lpad(t.co_mun, 7, '0')
             ELSE t.co_mun END
),
fact_import AS (SELECT * FROM trade_resolved WHERE flow = 'import'),
fact_export AS (SELECT * FROM trade_resolved WHERE flow = 'export')
