-- uses: capacity_report
-- Capacity rows with the packaging volume credited to one resource per material.
SELECT material, description, department, sub_department, resource, volume_flag, volume_plac, unique_volume_plac
FROM capacity_report
