-- uses: packed_good_setups, labelled_model
-- Products mapped to formulation labels with the label's routing hours and the item's ERP set-up; the first item
-- per product and label is the one with the smallest description (nulls last), then key.
SELECT product, label, material, description, fixed_hours, variable_hours, weighed_lot, erp_setup, erp_lab_setup
FROM (SELECT i.product, i.label, i.material, d.description, f.fixed_hours, f.variable_hours, f.weighed_lot,
             e.mach_su AS erp_setup, e.lab_su AS erp_lab_setup,
             row_number() OVER (PARTITION BY i.product, i.label ORDER BY d.description ASC NULLS LAST, i.material) AS n
      FROM (SELECT DISTINCT s.product, m.material, m.label FROM labelled_model m
            JOIN capacity_sheets s ON s.sheet = 'label' AND s.name = m.material WHERE m.label IS NOT NULL) i
      LEFT JOIN (SELECT material, max(upper(trim(description))) AS description
                 FROM (SELECT material, parent_desc AS description FROM bom_lines
                       UNION ALL SELECT component, component_desc FROM bom_lines) n
                 WHERE description IS NOT NULL GROUP BY material) d ON d.material = i.material
      LEFT JOIN (SELECT DISTINCT name AS label, fixed_hours, variable_hours, weighed_lot FROM capacity_sheets WHERE sheet = 'routing') f ON f.label = i.label
      LEFT JOIN packed_good_setups e ON e.material = upper(regexp_replace(i.material, '\s+', '', 'g'))) r
WHERE n = 1
