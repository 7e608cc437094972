SELECT material, (isoyear(d) * 100 + week(d))::INTEGER AS year_week, uom,
       0::DECIMAL(18,4) AS stock, demand, receipts,
       CASE WHEN demand = 0 THEN receipts ELSE demand END AS quantity
FROM (
  SELECT material, uom,
    CASE
      WHEN receipt_type IN ('BI', 'EG', 'EI') THEN CASE WHEN start_date < DATE '2026-01-05' THEN DATE '2026-01-05' ELSE start_date END
      WHEN receipt_type IN ('AU', 'AV', 'AY') THEN CASE WHEN start_date < DATE '2026-01-05' THEN available_at::DATE ELSE start_date END
      WHEN receipt_type IN ('AA', 'AB', 'AI', 'AJ') THEN
        CASE WHEN available_at IS NULL THEN (CASE WHEN start_date < DATE '2026-01-05' THEN DATE '2026-01-05' ELSE start_date END)
             WHEN available_at::DATE < DATE '2026-01-05' THEN DATE '2026-01-05' ELSE available_at::DATE END
      WHEN receipt_type = 'EQ' THEN end_date
      ELSE start_date
    END AS d,
    CASE WHEN receipt_type IN ('AU', 'AY', 'EK', 'AV', 'ZT', 'EQ', 'EG', 'AW', 'BI', 'EL') THEN -quantity ELSE 0 END AS demand,
    CASE WHEN receipt_type IN ('AA', 'AJ', 'EI', 'AI', 'EE', 'AB', 'ZS') THEN quantity ELSE 0 END AS receipts
  FROM plan_receipts
  WHERE location = 'PL01' AND (material LIKE 'H%' OR material LIKE 'F%') AND calendar_year < year(DATE '2026-01-05') + 2
) t
