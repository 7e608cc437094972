-- uses: plant_materials
-- Owner of every pallet line: set-aside stock, then the market of packed goods, then category, then buyer.
SELECT s.source_file, s.reporting_date, s.warehouse, s.item, s.description, s.category, s.licence_no,
       CASE
         WHEN upper(split_part(trim(s.description), ' ', 1)) = 'OBS' THEN 'Obsolete'
         WHEN upper(split_part(trim(s.description), ' ', 1)) = 'TEST' THEN 'Trials'
         WHEN upper(split_part(trim(s.description), ' ', 1)) = 'VAL' THEN 'Trials'
         WHEN s.category = 'FERT' AND a.market_code IS NOT NULL THEN 'Market ' || a.market_code
         WHEN s.category = 'FERT' THEN 'Packed goods'
         WHEN s.category = 'HALB' THEN 'Bulk'
         WHEN s.category = 'INTR' THEN 'Bulk'
         WHEN s.category = 'ZPAK' THEN 'Packaging'
         WHEN s.category = 'ZRAW' THEN 'Raw materials'
         WHEN s.category = 'EMPT' THEN 'Empties'
         WHEN s.category = 'LAB' THEN 'Laboratory'
         WHEN s.category = 'MAINT' THEN 'Maintenance'
         WHEN s.category IS NULL AND starts_with(a.purchasing_group, 'P0') THEN 'Packaging'
         WHEN s.category IS NULL AND starts_with(a.purchasing_group, 'P1') THEN 'Raw materials'
         ELSE 'Other'
       END AS owner_class
FROM pallet_snapshots s
LEFT JOIN (SELECT m.material, m.material_type, p.purchasing_group, p.market_code, p.sourcing_flag
           FROM materials m LEFT JOIN plant_materials p ON m.material = p.material) a ON a.material = s.item
