-- uses: fill_to_bulk, item_labels
-- Fill-bulk links with the formulation routings of bulk items sharing the fill's description, and the bulk's label.
SELECT l.bulk, l.fill_desc, l.fill, r.resource, r.resource_desc, r.mach_su, r.lab_su, r.lab_cu, lb.label AS process_label
FROM (SELECT DISTINCT f.fill, f.bulk, d.description AS fill_desc
      FROM (SELECT DISTINCT fill, bulk FROM fill_to_bulk) f
      LEFT JOIN (SELECT material, max(upper(trim(description))) AS description
                 FROM (SELECT material, parent_desc AS description FROM bom_lines
                       UNION ALL SELECT component, component_desc FROM bom_lines) n
                 WHERE description IS NOT NULL GROUP BY material) d ON d.material = f.fill) l
LEFT JOIN (SELECT DISTINCT d.description AS fill_desc, o.resource, o.resource_desc, o.mach_su, o.lab_su, o.lab_cu
           FROM (SELECT DISTINCT material, resource, resource_desc, mach_su, lab_su, lab_cu FROM routing_ops
                 WHERE starts_with(material, 'H') AND department = 'FORM' AND mach_su > 1 AND lab_su > 1 AND deletion_flag IS DISTINCT FROM 'X') o
           JOIN (SELECT material, max(upper(trim(description))) AS description
                 FROM (SELECT material, parent_desc AS description FROM bom_lines
                       UNION ALL SELECT component, component_desc FROM bom_lines) n
                 WHERE description IS NOT NULL GROUP BY material) d ON d.material = o.material) r
  ON r.fill_desc = l.fill_desc
LEFT JOIN item_labels lb ON lb.item = l.bulk
