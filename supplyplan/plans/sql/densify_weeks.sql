-- uses: active_horizon
SELECT g.material, g.year_week, a.uom,
       CASE WHEN a.material IS NULL THEN 0::DECIMAL(38,4) ELSE a.stock END AS stock,
       CASE WHEN a.material IS NULL THEN 0::DECIMAL(38,4) ELSE a.demand END AS demand,
       CASE WHEN a.material IS NULL THEN 0::DECIMAL(38,4) ELSE a.receipts END AS receipts,
       CASE WHEN a.material IS NULL THEN 0::DECIMAL(38,4) ELSE a.quantity END AS quantity
FROM (SELECT m.material, w.year_week FROM (SELECT DISTINCT material FROM active_horizon) m
      CROSS JOIN (SELECT DISTINCT year_week FROM active_horizon) w) g
LEFT JOIN active_horizon a ON a.material = g.material AND a.year_week = g.year_week
