SELECT material, (isoyear(d) * 100 + week(d))::INTEGER AS year_week, uom,
       0::DECIMAL(18,4) AS stock, 0::DECIMAL(18,4) AS demand,
       CASE WHEN quantity >= 0 THEN quantity ELSE 0 END AS receipts, quantity
FROM (SELECT *, coalesce(rescheduled_date, finish_date) AS d FROM mrp_elements
      WHERE plant = 'PL01' AND element IN ('LA', 'BE', 'BA') AND (material LIKE 'H%' OR material LIKE 'F%')) t
WHERE d IS NULL OR isoyear(d) < isoyear(DATE '2026-01-05') + 2
