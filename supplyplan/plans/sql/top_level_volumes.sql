-- uses: budget_lot_sizes
-- Seed rows: keys without white space and upper-cased, empty volumes dropped; pack rows keep their lot size.
SELECT v.plan_kind, v.material, v.description, v.volume,
       CAST(CASE WHEN v.plan_kind = 'pack' THEN v.lot_size ELSE l.plant_lot_size END AS DECIMAL(18,4)) AS lot_size,
       v.explode
FROM (SELECT plan_kind, upper(regexp_replace(material, '\s+', '', 'g')) AS material, description, volume, lot_size,
             explode
      FROM volume_plans
      WHERE plan_kind IN ('pack', 'semi', 'stock_build') AND volume IS NOT NULL AND volume <> 0) v
LEFT JOIN budget_lot_sizes l ON l.material = v.material
