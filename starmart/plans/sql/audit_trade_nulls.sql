SELECT count(*) FILTER (WHERE year IS NULL OR country_code IS NULL OR heading_code IS NULL
                        OR net_kg IS NULL OR fob_value IS NULL) AS null_rows
FROM fact_import
