-- uses: opening_stock, purchase_receipts, component_flows, inbound_plan_flows, outbound_plan_flows
SELECT material, year_week, min(uom) AS uom, sum(stock)::DECIMAL(38,4) AS stock, sum(demand)::DECIMAL(38,4) AS demand,
       sum(receipts)::DECIMAL(38,4) AS receipts, sum(quantity)::DECIMAL(38,4) AS quantity
FROM (SELECT * FROM opening_stock UNION ALL SELECT * FROM purchase_receipts UNION ALL SELECT * FROM component_flows
      UNION ALL SELECT * FROM inbound_plan_flows UNION ALL SELECT * FROM outbound_plan_flows) f
GROUP BY material, year_week
