-- uses: split_orders
SELECT material AS product, 'PL01' AS target, order_qty AS quantity, '29.11.2026' AS available_on, 'X' AS firmed
FROM split_orders
