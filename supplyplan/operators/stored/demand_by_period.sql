SELECT shipped.material, m.description, shipped.fiscal_year, shipped.fiscal_period, shipped.quantity
FROM (
    SELECT material,
           year(coalesce(netting_start, start_date)) AS fiscal_year,
           month(coalesce(netting_start, start_date)) AS fiscal_period,
           CAST(sum(quantity) AS DECIMAL(38, 4)) AS quantity
    FROM {plan_receipts}
    WHERE source_location = :plant
      AND ((startswith(status, 'S2O') AND status NOT IN ('S2O_FIRM', 'S2O_PLANNED')) OR status = 'Transfer')
      AND start_date >= :first_day AND start_date < :end_day
    GROUP BY 1, 2, 3
) shipped
LEFT JOIN {materials} m ON shipped.material = m.material
