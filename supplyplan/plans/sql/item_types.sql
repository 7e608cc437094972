-- uses: plant_materials
-- Projection item type of each PL01 material, first matching rule.
SELECT material,
  CASE
    WHEN starts_with(description, 'OBS ') THEN 'EXCLUDED'
    WHEN material_type = 'VERP' THEN 'VERP'
    WHEN material_type = 'ZMPS' THEN 'ZMPS'
    WHEN material_type = 'FERT' THEN 'Saleable Goods'
    WHEN material_type = 'HALB' AND sourcing_flag = '7' THEN 'SF4S'
    WHEN material_type = 'ZRAW' THEN 'Inact RM'
    WHEN material_group IN ('MG001', 'MG002', 'MG003', 'MG004', 'MG005') THEN 'PPM'
    WHEN material_type = 'ZPAK' THEN 'NON PPM'
    WHEN material_group = 'MG010' THEN 'NON PPM'
    WHEN base_uom NOT IN ('EA', 'VL') THEN 'API Finished'
    WHEN procurement_type IN ('F', 'E', 'X') THEN 'Semi Finished'
    ELSE 'NOT VALID'
  END AS item_type,
  group_name, group_code
FROM plant_materials
