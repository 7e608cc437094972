-- The finance sheet reshaped into the capacity report's thirty columns under the default rules, packaging volume credited once per material.
SELECT '?' AS version, '?' AS year, department, sub_department, resource, resource_desc, volume_flag, fill_pack,
       material, description, family, presentation, profit_centre, volume, volume_plac,
       coalesce(CASE WHEN is_packaging THEN coalesce(credited, 0.0::DOUBLE)
                     WHEN volume_flag = 'Y' AND department IS DISTINCT FROM 'ADMIN' THEN volume_plac
                     ELSE 0.0::DOUBLE END, 0.0::DOUBLE) AS unique_volume_plac,
       volume_sales_unit, base_quantity, lab_hours, mach_hours, batches, batches AS form_batches, lot_size,
       multi_plac, multi_sales_unit, recipe, 0.0::DOUBLE AS nbc_total, 0.0::DOUBLE AS nbc, volume / 1000.0 AS volume_k,
       batches * lot_size AS lot_x_lot_size
FROM (
SELECT *,
       CASE WHEN candidate AND sub_department IS NOT NULL AND resource IS NOT NULL
                 AND dense_rank() OVER (PARTITION BY material, candidate
                                        ORDER BY sub_department ASC NULLS FIRST, resource ASC NULLS FIRST) = 1
            THEN avg(volume_plac) OVER (PARTITION BY material, sub_department, resource, candidate) END AS credited
FROM (
SELECT *, is_packaging AND volume_flag = 'Y' AS candidate
FROM (
  SELECT e.material, e.description, m.profit_centre, m.presentation, m.category_text AS family, e.recipe, e.resource,
         a.department, a.sub_department, a.resource_desc, a.volume_flag, a.fill_pack,
         coalesce(a.department = 'PACK', false) AS is_packaging,
         e.base_quantity::DOUBLE AS base_quantity, e.volume::DOUBLE AS volume, e.mach_hours::DOUBLE AS mach_hours,
         e.lab_hours::DOUBLE AS lab_hours, e.batches::DOUBLE AS batches, coalesce(u.plac, 1.0) AS multi_plac,
         coalesce(u.sales, 1.0) AS multi_sales_unit, e.volume::DOUBLE / nullif(e.batches::DOUBLE, 0) AS lot_size,
         e.volume * coalesce(u.plac, 1.0) AS volume_plac, e.volume * coalesce(u.sales, 1.0) AS volume_sales_unit
  FROM (SELECT DISTINCT name AS material, description, recipe, base_quantity, resource, line_no, volume, mach_hours, lab_hours,
               batches FROM capacity_sheets WHERE sheet = 'finance') e
  JOIN materials m ON m.material = e.material
  LEFT JOIN (SELECT material, resource, department, sub_department, resource_desc, volume_flag,
                    CASE WHEN department = 'PACK' THEN 'Packaging' WHEN department = 'FORM' THEN 'Formulation'
                         WHEN department = 'WEIGH' THEN 'Formulation' ELSE 'Other' END AS fill_pack
             FROM (SELECT material, resource, max(department) AS department, max(sub_department) AS sub_department,
                          max(resource_desc) AS resource_desc,
                          max(CASE WHEN volume_flag = 'X' THEN 'Y' ELSE 'N' END) AS volume_flag
                   FROM routing_ops WHERE deletion_flag IS DISTINCT FROM 'X' GROUP BY material, resource) g) a
    ON a.material = e.material AND a.resource = e.resource
  LEFT JOIN (SELECT material, max(factor) FILTER (WHERE alt_uom = 'UN')::DOUBLE AS plac,
                    max(factor) FILTER (WHERE alt_uom = 'PAC')::DOUBLE AS sales FROM material_uom GROUP BY material) u
    ON u.material = e.material
) x
) y
) z
