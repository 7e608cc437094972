-- uses: consolidated_rows
SELECT material, description, explode, is_leaf, volume, orders, lot_sized_volume, material_type, group_code
FROM consolidated_rows
