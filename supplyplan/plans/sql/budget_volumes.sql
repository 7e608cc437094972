-- uses: consolidated_rows, plant_materials
-- In-house budget volume per material: lot-sized volume, else raw, of non-leaf rows summed.
SELECT v.material, v.budget_volume, p.lot_size AS plant_lot_size
FROM (SELECT material, sum(coalesce(lot_sized_volume, volume)) AS budget_volume
      FROM consolidated_rows WHERE NOT is_leaf GROUP BY material) v
JOIN plant_materials p ON p.material = v.material
WHERE p.sourcing_flag IS DISTINCT FROM '2' AND p.procurement_type IN ('E', 'X')
  AND p.m2m IS DISTINCT FROM 'WM2M' AND NOT coalesce(p.base_uom IN ('GM', 'KG'), false)
