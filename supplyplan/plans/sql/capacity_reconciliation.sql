-- uses: capacity_report, finance_capacity_report
-- Planned capacity against finance's per material and resource; sides without rows are 0.
SELECT coalesce(p.material, f.material) AS material, coalesce(p.resource, f.resource) AS resource,
       CASE WHEN f.n IS NULL THEN 'plan' WHEN p.n IS NULL THEN 'finance' ELSE 'both' END AS side,
       coalesce(p.mach, 0) AS plan_mach_hours, coalesce(f.mach, 0) AS finance_mach_hours,
       coalesce(f.mach, 0) - coalesce(p.mach, 0) AS mach_hours_gap,
       coalesce(p.lab, 0) AS plan_lab_hours, coalesce(f.lab, 0) AS finance_lab_hours,
       coalesce(f.lab, 0) - coalesce(p.lab, 0) AS lab_hours_gap,
       coalesce(p.vol, 0) AS plan_volume, coalesce(f.vol, 0) AS finance_volume,
       coalesce(f.vol, 0) - coalesce(p.vol, 0) AS volume_gap
FROM (SELECT material, resource, count(*) AS n, sum(mach_hours) AS mach, sum(lab_hours) AS lab, sum(unique_volume_plac) AS vol
      FROM capacity_report GROUP BY ALL) p
FULL JOIN (SELECT material, resource, count(*) AS n, sum(mach_hours) AS mach, sum(lab_hours) AS lab, sum(unique_volume_plac) AS vol
           FROM finance_capacity_report GROUP BY ALL) f
  ON p.material IS NOT DISTINCT FROM f.material AND p.resource IS NOT DISTINCT FROM f.resource
