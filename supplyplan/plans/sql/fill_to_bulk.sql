-- Two hops over weight-measured edges between bulk-type keys; only fills that are never a component appear.
SELECT DISTINCT e.fill, e.bulk, c.component
FROM (SELECT DISTINCT material AS fill, component AS bulk FROM bom_lines
      WHERE material LIKE '%H%' AND component LIKE '%H%' AND regexp_matches(component_uom, 'GM|KG')) e
LEFT JOIN (SELECT DISTINCT material AS bulk, component FROM bom_lines
           WHERE material LIKE '%H%' AND component LIKE '%H%' AND regexp_matches(component_uom, 'GM|KG')) c
  ON c.bulk = e.bulk
WHERE NOT EXISTS (SELECT 1 FROM bom_lines b
                  WHERE b.component = e.fill AND b.material LIKE '%H%' AND regexp_matches(b.component_uom, 'GM|KG'))
