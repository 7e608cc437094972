SELECT 'ACTUAL' AS inventory_type, s.fiscal_year, s.fiscal_period, s.material, s.batch, s.quantity,
       (s.quantity * m.unit_price)::DECIMAL(38,8) AS value
FROM stock_daily s LEFT JOIN materials m ON s.material = m.material
WHERE s.day = (SELECT max(day) FROM stock_daily WHERE fiscal_period = '012.2025')
