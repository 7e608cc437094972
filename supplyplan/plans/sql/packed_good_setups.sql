-- ERP set-ups per packed good: formulation operations of the bulk items directly in its BOM, each item once.
SELECT b.material, sum(o.mach_su) AS mach_su, sum(o.lab_su) AS lab_su
FROM (SELECT DISTINCT upper(regexp_replace(material, '\s+', '', 'g')) AS material, component FROM bom_lines WHERE starts_with(component, 'H')) b
JOIN routing_ops o ON o.material = b.component
WHERE o.department = 'FORM' AND o.mach_su > 1 AND o.lab_su > 1 AND o.deletion_flag IS DISTINCT FROM 'X'
GROUP BY 1
