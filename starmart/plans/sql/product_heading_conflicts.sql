SELECT heading_code, column_name, value, count(*) AS subheadings
FROM (SELECT co_sh4 AS heading_code, column_name, value
      FROM (SELECT co_sh4, 'no_sh4_por' AS column_name, no_sh4_por AS value FROM products_sh
            UNION ALL SELECT co_sh4, 'no_sh4_esp', no_sh4_esp FROM products_sh
            UNION ALL SELECT co_sh4, 'no_sh4_ing', no_sh4_ing FROM products_sh
            UNION ALL SELECT co_sh4, 'co_sh2', co_sh2 FROM products_sh
            UNION ALL SELECT co_sh4, 'no_sh2_por', no_sh2_por FROM products_sh
            UNION ALL SELECT co_sh4, 'no_sh2_esp', no_sh2_esp FROM products_sh
            UNION ALL SELECT co_sh4, 'no_sh2_ing', no_sh2_ing FROM products_sh
            UNION ALL SELECT co_sh4, 'co_ncm_secrom', co_ncm_secrom FROM products_sh
            UNION ALL SELECT co_sh4, 'no_sec_por', no_sec_por FROM products_sh
            UNION ALL SELECT co_sh4, 'no_sec_esp', no_sec_esp FROM products_sh
            UNION ALL SELECT co_sh4, 'no_sec_ing', no_sec_ing FROM products_sh)) v
WHERE (heading_code, column_name) IN (
    SELECT co_sh4, column_name FROM (
        SELECT co_sh4, 'no_sh4_por' AS column_name, no_sh4_por AS value FROM products_sh
        UNION ALL SELECT co_sh4, 'no_sh4_esp', no_sh4_esp FROM products_sh
        UNION ALL SELECT co_sh4, 'no_sh4_ing', no_sh4_ing FROM products_sh
        UNION ALL SELECT co_sh4, 'co_sh2', co_sh2 FROM products_sh
        UNION ALL SELECT co_sh4, 'no_sh2_por', no_sh2_por FROM products_sh
        UNION ALL SELECT co_sh4, 'no_sh2_esp', no_sh2_esp FROM products_sh
        UNION ALL SELECT co_sh4, 'no_sh2_ing', no_sh2_ing FROM products_sh
        UNION ALL SELECT co_sh4, 'co_ncm_secrom', co_ncm_secrom FROM products_sh
        UNION ALL SELECT co_sh4, 'no_sec_por', no_sec_por FROM products_sh
        UNION ALL SELECT co_sh4, 'no_sec_esp', no_sec_esp FROM products_sh
        UNION ALL SELECT co_sh4, 'no_sec_ing', no_sec_ing FROM products_sh)
    GROUP BY co_sh4, column_name HAVING count(DISTINCT coalesce(value, chr(0))) >= 2)
GROUP BY heading_code, column_name, value
