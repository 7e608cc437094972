SELECT 'WIP' AS inventory_type, o.material, w.order_no AS batch, 0::DECIMAL(18,4) AS quantity,
       sum(w.line_value)::DECIMAL(38,8) AS value
FROM (SELECT f.order_no,
             coalesce(CASE WHEN f.quantity <> 0 THEN f.quantity * m.unit_price END, f.amount, 0)::DECIMAL(38,8) AS line_value
      FROM finance_adjustments f LEFT JOIN materials m ON f.material = m.material
      WHERE f.kind = 'WIP' AND f.quantity IS NOT NULL) w
JOIN (SELECT DISTINCT order_no, material FROM production_orders) o ON w.order_no = o.order_no
GROUP BY o.material, w.order_no
