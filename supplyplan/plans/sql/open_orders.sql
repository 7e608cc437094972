SELECT plant, order_no, order_type, status, material, part_source, split_part(production_version, '_', 1) AS production_version,
       split_part(routing, '_', 1) AS routing, alt_bom, quantity, start_date, end_date, netting_start, netting_end
FROM production_orders
WHERE (order_category = 'process' AND order_type IN ('Firm', 'Work')) OR (order_category = 'planned' AND part_source = 'Make')
