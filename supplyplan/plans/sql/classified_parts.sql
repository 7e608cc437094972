-- uses: closing_stock, stock_write_downs, wip_valuation, valuation_item_types
SELECT p.inventory_type, p.material, p.batch, a.group_code, a.item_type, p.quantity::DECIMAL(38,4) AS quantity,
       p.value::DECIMAL(38,8) AS value
FROM (SELECT inventory_type, material, batch, quantity, value::DECIMAL(38,8) AS value FROM closing_stock
      UNION ALL SELECT inventory_type, material, batch, quantity, value::DECIMAL(38,8) FROM stock_write_downs
                WHERE inventory_type = 'DISTRESSED'
      UNION ALL SELECT inventory_type, material, batch, quantity, value FROM wip_valuation) p
LEFT JOIN valuation_item_types a ON p.material = a.material
