-- uses: budget_volumes
SELECT material, recipe, operation_no, resource, n::BIGINT AS batches,
  CASE WHEN operation_base_qty > 1000 THEN n * (mach_su + mach_cu + mach_rt)
       WHEN operation_base_qty IS NOT NULL THEN n * (mach_su + mach_cu) + run * mach_rt END AS mach_hours,
  n * (lab_su + lab_cu) + run * lab_rt AS lab_hours
FROM (
  SELECT v.material, r.*,
    ceil(round_even(v.budget_volume / nullif(v.plant_lot_size::DOUBLE, 0) * 1e6, 0) / 1e6) AS n,
    v.budget_volume / nullif(r.header_base_qty / 1000.0, 0) / 1000.0 AS run
  FROM budget_volumes v JOIN routing_ops r ON r.material = v.material
  WHERE r.deletion_flag IS DISTINCT FROM 'X'
) t
