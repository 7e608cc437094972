-- uses: snapshot_file_selection, plant_materials
-- Distinct licences per file, day, warehouse and profit group; with no rules both classes are 'Other'.
SELECT s.source_file, f.reporting_day, s.warehouse,
       CASE WHEN p.group_name IS NOT NULL AND trim(p.group_name) <> '' THEN lower(p.group_name)
            ELSE lower(m.profit_centre) END AS profit_group,
       'Other' AS storage_class, 'Other' AS owner_class,
       count(DISTINCT s.licence_no) AS pallets
FROM pallet_snapshots s
JOIN snapshot_file_selection f ON f.source_file = s.source_file
LEFT JOIN materials m ON m.material = s.item
LEFT JOIN plant_materials p ON p.material = s.item
GROUP BY ALL
