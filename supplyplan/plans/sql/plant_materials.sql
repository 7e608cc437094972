-- Master rows joined to their PL01 plant row (repeated plant rows count once).
SELECT m.*, p.procurement_type, p.sourcing_flag, p.group_desc, p.group_code AS plant_group_code,
       p.purchasing_group, p.market_code, p.mrp_controller, p.lot_size, p.m2m,
       CASE WHEN p.group_desc IS NULL THEN 'NO GROUP' ELSE upper(p.group_desc) END AS group_name,
       CASE WHEN p.group_desc IS NULL THEN '0000000' ELSE p.group_code END AS group_code
FROM materials m
JOIN (SELECT DISTINCT * FROM material_plants WHERE plant = 'PL01') p ON m.material = p.material
