SELECT 'states' AS table_name, count(*) AS rows FROM states
UNION ALL SELECT 'municipalities', count(*) FROM municipalities
UNION ALL SELECT 'countries', count(*) FROM countries
UNION ALL SELECT 'products_sh', count(*) FROM products_sh
UNION ALL SELECT 'trade_imports', count(*) FROM trade_imports
UNION ALL SELECT 'trade_exports', count(*) FROM trade_exports
UNION ALL SELECT 'revenue_lines', count(*) FROM revenue_lines
