SELECT material, (isoyear(DATE '2026-01-05') * 100 + week(DATE '2026-01-05'))::INTEGER AS year_week, uom,
       quantity AS stock, 0::DECIMAL(18,4) AS demand, 0::DECIMAL(18,4) AS receipts, quantity
FROM mrp_elements
WHERE plant IN ('PL01') AND element IN ('WB', 'QM') AND (material LIKE 'H%' OR material LIKE 'F%')
