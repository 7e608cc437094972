-- uses: weekly_flow_ledger
SELECT material, year_week, uom, stock, demand, receipts, quantity
FROM (
  SELECT *,
    coalesce(sum(stock) OVER (PARTITION BY material), 0) <> 0
    OR coalesce(sum(demand) OVER (PARTITION BY material), 0) <> 0
    OR coalesce(sum(receipts) OVER (PARTITION BY material), 0) <> 0 AS moving
  FROM weekly_flow_ledger
  WHERE year_week >= (isoyear(DATE '2026-01-05') * 100 + week(DATE '2026-01-05'))
    AND year_week < (isoyear(DATE '2026-01-05' + INTERVAL 546 DAY) * 100 + week(DATE '2026-01-05' + INTERVAL 546 DAY))
) t WHERE moving
