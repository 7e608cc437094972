SELECT recipe, string_agg(resource, ' // ' ORDER BY resource) AS line_codes,
       string_agg(resource_desc, ' // ' ORDER BY resource) AS line_names
FROM (SELECT recipe, resource, min(resource_desc) AS resource_desc FROM routing_ops
      WHERE deletion_flag IS NULL AND (department IS NULL OR department <> 'FIN')
        AND substr(resource, 4, 1) IN ('D', 'H') AND substr(resource, 5, 1) IN ('B', 'D', 'G', 'U', 'W', 'Y', 'P')
      GROUP BY recipe, resource) t
GROUP BY recipe
