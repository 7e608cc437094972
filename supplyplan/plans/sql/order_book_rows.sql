-- uses: open_orders, net_production_receipts, material_lines
SELECT o.plant, o.order_no, o.order_type, o.material, m.description, o.quantity, o.start_date, o.end_date, l.line_codes,
       year(o.start_date)::INTEGER AS start_fiscal_year, month(o.start_date)::INTEGER AS start_fiscal_period,
       year(o.end_date)::INTEGER AS end_fiscal_year, month(o.end_date)::INTEGER AS end_fiscal_period
FROM (SELECT plant, order_no, order_type, material, quantity::DECIMAL(38,4) AS quantity, start_date, end_date FROM open_orders
      UNION ALL
      SELECT plant, order_no, 'Receipt', material, quantity, first_posting, last_posting FROM net_production_receipts) o
LEFT JOIN materials m ON o.material = m.material
LEFT JOIN material_lines l ON o.material = l.material
