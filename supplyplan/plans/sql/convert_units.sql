-- Multiplicity (UN), pack factor (PAC, else UN) and converted quantities of every production order.
SELECT o.plant, o.order_no, o.order_type, o.material, o.quantity, u.un AS multiplicity, coalesce(u.pac, u.un) AS pack_factor,
       (o.quantity * u.un)::DECIMAL(38,4) AS unit_quantity, (o.quantity * coalesce(u.pac, 1))::DECIMAL(38,4) AS pack_quantity
FROM production_orders o
LEFT JOIN (SELECT material, max(factor) FILTER (WHERE alt_uom = 'UN') AS un, max(factor) FILTER (WHERE alt_uom = 'PAC') AS pac
           FROM material_uom GROUP BY material) u ON u.material = o.material
