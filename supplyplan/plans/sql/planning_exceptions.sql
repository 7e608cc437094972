-- uses: top_level_volumes, explode_bom, budget_lot_sizes, consolidated_rows, plant_materials
SELECT DISTINCT material, reason FROM (
  SELECT t.material, 'no_bom' AS reason FROM top_level_volumes t
  WHERE t.explode IS DISTINCT FROM 'N' AND NOT EXISTS (SELECT 1 FROM bom_lines b WHERE b.material = t.material)
  UNION ALL
  SELECT material, 'no_lot_size' FROM top_level_volumes WHERE lot_size IS NULL OR lot_size = 0
  UNION ALL
  SELECT e.component, 'no_lot_size' FROM explode_bom e LEFT JOIN budget_lot_sizes l ON l.material = e.component
  WHERE NOT e.is_leaf AND (l.plant_lot_size IS NULL OR l.plant_lot_size = 0)
  UNION ALL
  SELECT c.material, 'no_recipe' FROM consolidated_rows c JOIN plant_materials p ON p.material = c.material
  WHERE NOT c.is_leaf AND p.sourcing_flag IS DISTINCT FROM '2' AND p.procurement_type IN ('E', 'X')
    AND p.m2m IS DISTINCT FROM 'WM2M' AND NOT coalesce(p.base_uom IN ('GM', 'KG'), false)
    AND NOT EXISTS (SELECT 1 FROM routing_ops r WHERE r.material = c.material)
) x
