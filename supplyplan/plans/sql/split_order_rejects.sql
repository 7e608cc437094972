-- uses: consolidated_rows
SELECT material, description, lot_size::DOUBLE AS lot_size, lot_sized_volume, orders,
       CASE WHEN orders IS NULL THEN 'undefined_orders' WHEN orders = 0 THEN 'zero_orders'
            ELSE 'negative_orders' END AS reason
FROM consolidated_rows
WHERE NOT is_leaf AND (orders IS NULL OR orders <= 0)
