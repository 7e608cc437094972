-- uses: production_lines
SELECT f.material, pl.line_codes, pl.line_names
FROM (SELECT material, min(recipe) AS recipe FROM routing_ops GROUP BY material) f
LEFT JOIN production_lines pl ON f.recipe = pl.recipe
