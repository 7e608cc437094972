-- uses: order_book_rows, plant_materials
SELECT b.* FROM order_book_rows b LEFT JOIN plant_materials p ON b.material = p.material
WHERE year(b.end_date) BETWEEN 2024 AND 2028 AND b.line_codes IS NOT NULL AND b.quantity IS NOT NULL AND b.quantity <> 0
  AND p.procurement_type = 'E'
  AND NOT (starts_with(b.description, 'OBS ') OR starts_with(b.description, 'TEST ') OR starts_with(b.description, 'VAL LOT ')
           OR (length(b.material) = 7 AND substr(b.material, 7, 1) IN ('X', 'Y', 'Z')))
