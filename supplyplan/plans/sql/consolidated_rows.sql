-- uses: top_level_volumes, explode_bom, budget_lot_sizes, material_dimension
-- Seed rows (never leaves, raw volume) and exploded rows summed per material, description, flag and leaf flag;
-- non-leaves lot-sized again from the sum with the PL01 lot size only.
SELECT s.material, s.description, s.explode, s.is_leaf, s.volume,
  CASE WHEN s.is_leaf OR l.plant_lot_size IS NULL OR l.plant_lot_size = 0 THEN NULL
       WHEN s.material LIKE 'H%' THEN ceil(round_even(s.volume / l.plant_lot_size::DOUBLE * 10.0 * 1e6, 0) / 1e6) / 10.0
       ELSE round_even(s.volume / l.plant_lot_size::DOUBLE, 0) END AS orders,
  CASE WHEN s.is_leaf OR l.plant_lot_size IS NULL OR l.plant_lot_size = 0 THEN NULL
       WHEN s.material LIKE 'H%' THEN l.plant_lot_size::DOUBLE * (ceil(round_even(s.volume / l.plant_lot_size::DOUBLE * 10.0 * 1e6, 0) / 1e6) / 10.0)
       ELSE l.plant_lot_size::DOUBLE * round_even(s.volume / l.plant_lot_size::DOUBLE, 0) END AS lot_sized_volume,
  l.plant_lot_size AS lot_size, d.material_type, d.group_code
FROM (
  SELECT material, description, explode, is_leaf, sum(volume) AS volume
  FROM (SELECT material, description, explode, false AS is_leaf, volume::DOUBLE AS volume FROM top_level_volumes
        UNION ALL
        SELECT component, component_desc, CASE WHEN is_leaf THEN 'N' ELSE 'Y' END, is_leaf, requirement FROM explode_bom) u
  GROUP BY material, description, explode, is_leaf
) s
LEFT JOIN budget_lot_sizes l ON l.material = s.material
LEFT JOIN material_dimension d ON d.material = s.material
