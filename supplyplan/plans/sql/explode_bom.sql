-- uses: top_level_volumes, budget_lot_sizes
-- Recursive explosion: each level is summed per component and description, then non-leaves are lot-sized
-- and feed the next level with their lot-sized volume (null as 0).
SELECT level, component, component_desc, is_leaf, requirement, orders, lot_sized_volume FROM (
WITH RECURSIVE levels(level, component, component_desc, is_leaf, requirement, orders, lot_sized_volume) AS (
  SELECT r.level, r.component, r.component_desc, h.material IS NULL, r.requirement,
    CASE WHEN h.material IS NULL OR l.plant_lot_size IS NULL OR l.plant_lot_size = 0 THEN NULL
         WHEN r.component LIKE 'H%' THEN ceil(round_even(r.requirement / l.plant_lot_size::DOUBLE * 10.0 * 1e6, 0) / 1e6) / 10.0
         ELSE round_even(r.requirement / l.plant_lot_size::DOUBLE, 0) END,
    CASE WHEN h.material IS NULL OR l.plant_lot_size IS NULL OR l.plant_lot_size = 0 THEN NULL
         WHEN r.component LIKE 'H%' THEN l.plant_lot_size::DOUBLE * (ceil(round_even(r.requirement / l.plant_lot_size::DOUBLE * 10.0 * 1e6, 0) / 1e6) / 10.0)
         ELSE l.plant_lot_size::DOUBLE * round_even(r.requirement / l.plant_lot_size::DOUBLE, 0) END
  FROM (
    SELECT 1 AS level, b.component, b.component_desc,
      coalesce(sum(CASE WHEN b.fixed_indicator = 'X' THEN b.quantity::DOUBLE * p.orders
                        ELSE b.quantity::DOUBLE * (1.0 + coalesce(b.scrap_pct::DOUBLE, 0.0) / 100.0)
                             / nullif(b.base_quantity::DOUBLE, 0) * p.volume END), 0.0) AS requirement
    FROM (SELECT t.material, t.volume::DOUBLE AS volume,
                 CASE WHEN t.lot_size IS NULL OR t.lot_size = 0 THEN NULL
                      WHEN t.material LIKE 'H%' THEN ceil(round_even(t.volume::DOUBLE / t.lot_size::DOUBLE * 10.0 * 1e6, 0) / 1e6) / 10.0
                      ELSE round_even(t.volume::DOUBLE / t.lot_size::DOUBLE, 0) END AS orders
          FROM top_level_volumes t WHERE t.explode IS DISTINCT FROM 'N') p
    JOIN bom_lines b ON b.material = p.material
    GROUP BY b.component, b.component_desc
  ) r
  LEFT JOIN (SELECT DISTINCT material FROM bom_lines) h ON h.material = r.component
  LEFT JOIN budget_lot_sizes l ON l.material = r.component
  UNION ALL
  SELECT r.level, r.component, r.component_desc, h.material IS NULL, r.requirement,
    CASE WHEN h.material IS NULL OR l.plant_lot_size IS NULL OR l.plant_lot_size = 0 THEN NULL
         WHEN r.component LIKE 'H%' THEN ceil(round_even(r.requirement / l.plant_lot_size::DOUBLE * 10.0 * 1e6, 0) / 1e6) / 10.0
         ELSE round_even(r.requirement / l.plant_lot_size::DOUBLE, 0) END,
    CASE WHEN h.material IS NULL OR l.plant_lot_size IS NULL OR l.plant_lot_size = 0 THEN NULL
         WHEN r.component LIKE 'H%' THEN l.plant_lot_size::DOUBLE * (ceil(round_even(r.requirement / l.plant_lot_size::DOUBLE * 10.0 * 1e6, 0) / 1e6) / 10.0)
         ELSE l.plant_lot_size::DOUBLE * round_even(r.requirement / l.plant_lot_size::DOUBLE, 0) END
  FROM (
    SELECT lv.level + 1 AS level, b.component, b.component_desc,
      coalesce(sum(CASE WHEN b.fixed_indicator = 'X' THEN b.quantity::DOUBLE * lv.orders
                        ELSE b.quantity::DOUBLE * (1.0 + coalesce(b.scrap_pct::DOUBLE, 0.0) / 100.0)
                             / nullif(b.base_quantity::DOUBLE, 0) * coalesce(lv.lot_sized_volume, 0.0) END), 0.0) AS requirement
    FROM levels lv JOIN bom_lines b ON b.material = lv.component
    WHERE NOT lv.is_leaf AND lv.level < 100
    GROUP BY lv.level + 1, b.component, b.component_desc
  ) r
  LEFT JOIN (SELECT DISTINCT material FROM bom_lines) h ON h.material = r.component
  LEFT JOIN budget_lot_sizes l ON l.material = r.component
)
SELECT * FROM levels) e
