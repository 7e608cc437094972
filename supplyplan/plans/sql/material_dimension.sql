-- uses: plant_materials
SELECT material, description,
       CASE WHEN material_type = 'HALB' AND sourcing_flag = '7' THEN 'SF4S' ELSE material_type END AS material_type,
       base_uom, procurement_type, sourcing_flag, group_name, group_code, profit_centre, unit_price
FROM plant_materials
