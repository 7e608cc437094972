-- uses: budget_volumes, consolidated_rows, plant_materials
-- Thirty-column capacity report under the default rules: hours per material, recipe and resource; packaging volume
-- credited to the first (sub-department, resource) of each material among flagged packaging rows.
SELECT '?' AS version, '?' AS year, department, sub_department, resource, resource_desc, volume_flag, fill_pack,
       material, description, family, presentation, profit_centre, volume, volume_plac,
       coalesce(CASE WHEN is_packaging THEN coalesce(credited, 0.0::DOUBLE)
                     WHEN volume_flag = 'Y' AND department IS DISTINCT FROM 'ADMIN' THEN volume_plac
                     ELSE 0.0::DOUBLE END, 0.0::DOUBLE) AS unique_volume_plac,
       volume_sales_unit, base_quantity, lab_hours, mach_hours, batches, batches AS form_batches, lot_size,
       multi_plac, multi_sales_unit, recipe, 0.0::DOUBLE AS nbc_total, 0.0::DOUBLE AS nbc, volume / 1000.0 AS volume_k,
       batches::DOUBLE * lot_size AS lot_x_lot_size
FROM (
SELECT *,
       CASE WHEN candidate AND sub_department IS NOT NULL AND resource IS NOT NULL
                 AND dense_rank() OVER (PARTITION BY material, candidate
                                        ORDER BY sub_department ASC NULLS FIRST, resource ASC NULLS FIRST) = 1
            THEN avg(volume_plac) OVER (PARTITION BY material, sub_department, resource, candidate) END AS credited
FROM (
SELECT *, is_packaging AND volume_flag = 'Y' AS candidate
FROM (
  SELECT s.*, a.department, a.sub_department, a.resource_desc, a.volume_flag, a.fill_pack,
         coalesce(a.department = 'PACK', false) AS is_packaging,
         coalesce(u.plac, 1.0) AS multi_plac, coalesce(u.sales, 1.0) AS multi_sales_unit,
         s.volume * coalesce(u.plac, 1.0) AS volume_plac, s.volume * coalesce(u.sales, 1.0) AS volume_sales_unit
  FROM (
    SELECT material, description, profit_centre, lot_size, volume, recipe, family, batches, base_quantity, resource,
           presentation, sum(mach) AS mach_hours, sum(lab) AS lab_hours
    FROM (
      SELECT material, description, profit_centre, lot_size, volume, recipe, family, n::BIGINT AS batches,
             base_quantity, resource, presentation,
             CASE WHEN operation_base_qty > 1000 THEN n * (mach_su + mach_cu + mach_rt)
                  WHEN operation_base_qty IS NOT NULL THEN n * (mach_su + mach_cu) + run * mach_rt END AS mach,
             n * (lab_su + lab_cu) + run * lab_rt AS lab
      FROM (
        SELECT v.material, coalesce(d.budget_description, p.description) AS description,
               coalesce(p.profit_centre, p.group_name) AS profit_centre, v.plant_lot_size::DOUBLE AS lot_size,
               v.budget_volume::DOUBLE AS volume, r.recipe, p.category_text AS family, p.presentation,
               r.header_base_qty AS base_quantity, r.resource, r.operation_base_qty, r.mach_su, r.mach_cu, r.mach_rt,
               r.lab_su, r.lab_cu, r.lab_rt,
               ceil(round_even(v.budget_volume::DOUBLE / nullif(v.plant_lot_size::DOUBLE, 0) * 1e6, 0) / 1e6) AS n,
               v.budget_volume::DOUBLE / nullif(r.header_base_qty / 1000.0, 0) / 1000.0 AS run
        FROM budget_volumes v
        JOIN plant_materials p ON p.material = v.material
        LEFT JOIN (SELECT material, min(description) AS budget_description FROM consolidated_rows
                   WHERE NOT is_leaf GROUP BY material) d ON d.material = v.material
        JOIN routing_ops r ON r.material = v.material AND r.deletion_flag IS DISTINCT FROM 'X'
      ) o
    ) h
    GROUP BY ALL
  ) s
  LEFT JOIN (SELECT material, resource, department, sub_department, resource_desc, volume_flag,
                    CASE WHEN department = 'PACK' THEN 'Packaging' WHEN department = 'FORM' THEN 'Formulation'
                         WHEN department = 'WEIGH' THEN 'Formulation' ELSE 'Other' END AS fill_pack
             FROM (SELECT material, resource, max(department) AS department, max(sub_department) AS sub_department,
                          max(resource_desc) AS resource_desc,
                          max(CASE WHEN volume_flag = 'X' THEN 'Y' ELSE 'N' END) AS volume_flag
                   FROM routing_ops WHERE deletion_flag IS DISTINCT FROM 'X' GROUP BY material, resource) g) a
    ON a.material = s.material AND a.resource = s.resource
  LEFT JOIN (SELECT material, max(factor) FILTER (WHERE alt_uom = 'UN')::DOUBLE AS plac,
                    max(factor) FILTER (WHERE alt_uom = 'PAC')::DOUBLE AS sales FROM material_uom GROUP BY material) u
    ON u.material = s.material
) x
) y
) z
