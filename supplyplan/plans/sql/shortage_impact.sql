-- uses: enrich_projection, project_inventory
-- Packed goods above each material that runs out, found by climbing the bill of materials up to 60 levels.
SELECT s.material, s.first_week, s.lowest_projected, p.item AS packed_good, p.bom_steps,
       CASE WHEN p.item IS NOT NULL THEN
         coalesce((SELECT -sum(e.demand) FROM enrich_projection e WHERE e.material = p.item AND e.year_week >= s.first_week), 0)
       END::DECIMAL(38,4) AS demand_at_risk
FROM (SELECT material, min(year_week) AS first_week, min(projected)::DECIMAL(38,4) AS lowest_projected
      FROM project_inventory WHERE projected < 0 GROUP BY material) s
LEFT JOIN (
  SELECT material, item, min(bom_steps) AS bom_steps FROM (
    WITH RECURSIVE containing(material, item, bom_steps) AS (
      SELECT DISTINCT material, material, 0 FROM project_inventory WHERE projected < 0
      UNION
      SELECT c.material, b.material, c.bom_steps + 1 FROM containing c JOIN bom_lines b ON b.component = c.item
      WHERE c.bom_steps < 60
    )
    SELECT * FROM containing
  ) r WHERE item LIKE 'F%' GROUP BY material, item
) p ON p.material = s.material
