-- uses: production_order_book, material_dimension
-- Order book plus the 2026 budget with master data, missing group names filled per code before the default group
-- applies, and the departments of each row's work centre (first 7 characters of its first line code).
SELECT r.source, r.plant, r.order_no, r.order_type, r.material, r.description, r.material_type, r.group_name,
       r.group_code, r.quantity, r.end_date, r.end_fiscal_year, r.end_fiscal_period, r.line_codes, r.work_centre,
       w.first.d AS department, w.first.s AS sub_department, '20260105' AS extraction_date
FROM (SELECT u.*, d.description, d.material_type,
             coalesce(upper(g.name), d.group_name) AS group_name,
             CASE WHEN g.name IS NOT NULL THEN g.group_code ELSE d.group_code END AS group_code,
             substring(split_part(u.line_codes, ' // ', 1), 1, 7) AS work_centre
      FROM (SELECT plant, order_no, order_type, material, quantity, end_date, end_fiscal_year, end_fiscal_period,
                   line_codes, 'orders' AS source
            FROM production_order_book
            UNION ALL
            SELECT NULL, NULL, 'Budget', upper(regexp_replace(material, '[ \t\n\x0B\f\r]+', '', 'g')),
                   volume::DECIMAL(38,4), NULL::DATE, year, NULL::INTEGER, line, 'budget'
            FROM volume_plans WHERE plan_kind IN ('pack', 'semi', 'stock_build') AND year = 2026) u
      LEFT JOIN material_dimension d ON d.material = u.material
      LEFT JOIN (SELECT DISTINCT p.material, p.group_code, coalesce(p.group_desc, c.name) AS name
                 FROM material_plants p
                 LEFT JOIN (SELECT group_code, max(group_desc) AS name FROM material_plants
                            WHERE plant = 'PL01' GROUP BY group_code) c ON c.group_code = p.group_code
                 WHERE p.plant = 'PL01') g ON g.material = d.material) r
LEFT JOIN (SELECT substring(resource, 1, 7) AS work_centre,
                  min({'d': department, 'has_sub': sub_department IS NOT NULL, 's': sub_department}) AS first
           FROM routing_ops
           WHERE deletion_flag IS NULL AND department IS NOT NULL
             AND regexp_replace(department, '[ \t\n\r\f\x0B\x{00a0}]+', '', 'g') <> ''
           GROUP BY 1) w ON w.work_centre = r.work_centre
