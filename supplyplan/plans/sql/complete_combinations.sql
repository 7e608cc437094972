-- uses: classified_parts
SELECT 'ACTUAL' AS inventory_type, g.group_code, t.item_type, NULL::VARCHAR AS material, NULL::VARCHAR AS batch,
       0::DECIMAL(18,4) AS quantity, 0::DECIMAL(38,4) AS value
FROM (SELECT DISTINCT group_code FROM classified_parts WHERE group_code IS NOT NULL AND trim(group_code) <> '') g
CROSS JOIN (VALUES ('Saleable Goods'), ('Inact RM'), ('PPM'), ('NON PPM'), ('Semi Finished'), ('API Finished'), ('SF4S')) t(item_type)
WHERE NOT EXISTS (SELECT 1 FROM classified_parts c WHERE c.group_code = g.group_code AND c.item_type = t.item_type)
UNION ALL
SELECT 'DISTRESSED', group_code, NULL, NULL, NULL, 0::DECIMAL(18,4), 0::DECIMAL(38,4)
FROM (SELECT DISTINCT group_code FROM classified_parts WHERE group_code IS NOT NULL AND trim(group_code) <> '') g2
