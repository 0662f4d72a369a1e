SELECT DISTINCT vl_arrecadacao, amount FROM revenue_resolved
