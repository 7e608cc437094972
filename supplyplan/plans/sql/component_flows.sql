-- uses: component_flow_rows
SELECT material, year_week, uom, sum(stock)::DECIMAL(38,4) AS stock, sum(demand)::DECIMAL(38,4) AS demand,
       sum(receipts)::DECIMAL(38,4) AS receipts, sum(quantity)::DECIMAL(38,4) AS quantity
FROM component_flow_rows GROUP BY material, year_week, uom
