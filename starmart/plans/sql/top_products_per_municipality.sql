SELECT municipality_code, rank, heading_code, fob_value
FROM (SELECT municipality_code,
             CAST(row_number() OVER (PARTITION BY municipality_code ORDER BY fob_value DESC NULLS LAST, heading_code)
                  AS INTEGER) AS rank,
             heading_code, fob_value
      FROM (SELECT municipality_code, heading_code, CAST(sum(fob_value) AS BIGINT) AS fob_value
            FROM fact_import
            WHERE municipality_code IS NOT NULL AND heading_code IS NOT NULL
            GROUP BY municipality_code, heading_code))
WHERE rank <= 5
