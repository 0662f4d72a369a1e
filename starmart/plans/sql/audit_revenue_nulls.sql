SELECT count(*) FILTER (WHERE amount IS NULL) AS null_rows FROM fact_revenue
