SELECT * FROM revenue_lines
