-- uses: lot_size_orders, top_level_volumes
-- First BOM level of the exploding seed rows (explode not N, null kept) at raw volume.
SELECT b.component, b.component_desc,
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
