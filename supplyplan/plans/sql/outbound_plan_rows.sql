SELECT material, (isoyear(d) * 100 + week(d))::INTEGER AS year_week, uom,
       0::DECIMAL(18,4) AS stock, demand, receipts,
       CASE WHEN demand = 0 THEN receipts ELSE demand END AS quantity
FROM (
  SELECT material, uom,
    CASE WHEN receipt_type IN ('BC', 'BH', 'EB', 'ED', 'EF', 'EH', 'EA', 'EE', 'AI', 'SR', 'ZN')
              AND start_date < DATE '2026-01-05' THEN DATE '2026-01-05' ELSE start_date END AS d,
    CASE WHEN receipt_type IN ('ED', 'EB', 'EH', 'BC', 'BH') THEN -quantity ELSE 0 END AS demand,
    CASE WHEN receipt_type IN ('EF', 'EA', 'ET') THEN quantity ELSE 0 END AS receipts
  FROM plan_receipts
  WHERE source_location = 'PL01' AND (location IS NULL OR location <> 'PL01')
    AND (material LIKE 'H%' OR material LIKE 'F%') AND calendar_year < year(DATE '2026-01-05') + 2
) t
