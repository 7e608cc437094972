SELECT material, (isoyear(d) * 100 + week(d))::INTEGER AS year_week, uom,
       CASE WHEN element IN ('WB', 'QM') THEN quantity ELSE 0 END AS stock,
       CASE WHEN element NOT IN ('WB', 'QM') AND quantity < 0 THEN quantity ELSE 0 END AS demand,
       CASE WHEN element NOT IN ('WB', 'QM') AND quantity >= 0 THEN quantity ELSE 0 END AS receipts,
       quantity
FROM (
  SELECT m.*,
    CASE
      WHEN m.element IN ('WB', 'QM') THEN DATE '2026-01-05'
      WHEN m.element = 'AR' THEN coalesce(o.actual_start, o.scheduled_release, m.finish_date)
      WHEN m.element = 'SB' THEN coalesce(o.scheduled_start, m.finish_date)
      ELSE coalesce(m.rescheduled_date, m.finish_date)
    END AS d
  FROM mrp_elements m
  LEFT JOIN (SELECT DISTINCT order_no, actual_start, scheduled_release, scheduled_start FROM production_orders) o
    ON m.element IN ('AR', 'SB') AND m.manufacturing_order = o.order_no
  WHERE m.plant = 'PL01' AND (m.material LIKE 'P%' OR m.material LIKE 'R%')
) t
WHERE d IS NULL OR isoyear(d) < isoyear(DATE '2026-01-05') + 2
