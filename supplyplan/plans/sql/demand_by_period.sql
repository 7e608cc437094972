SELECT s.material, m.description, s.fiscal_year, s.fiscal_period, s.quantity
FROM (SELECT material, year(coalesce(netting_start, start_date))::INTEGER AS fiscal_year,
             month(coalesce(netting_start, start_date))::INTEGER AS fiscal_period, sum(quantity)::DECIMAL(38,4) AS quantity
      FROM plan_receipts
      WHERE source_location = 'PL01'
        AND ((starts_with(status, 'S2O') AND status NOT IN ('S2O_FIRM', 'S2O_PLANNED')) OR status = 'Transfer')
        AND year(start_date) BETWEEN 2026 AND 2028
      GROUP BY 1, 2, 3) s
LEFT JOIN materials m ON s.material = m.material
