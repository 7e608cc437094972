-- uses: packed_good_setups, allocate_batches
-- Booth hours from the label's routing sheet, the ERP set-up estimate, and occupancy of the booth's yearly hours.
SELECT a.booth, a.label, a.year, a.scenario, a.profit_centre, a.material, a.line, a.volume_k, a.lot_size, a.yield_pct,
       a.batches, a.pct, a.allocated_batches, a.volume_up, f.fixed_hours, f.variable_hours, f.weighed_lot, e.mach_su AS erp_setup,
       c.hours_per_year,
       (f.fixed_hours + f.variable_hours * f.weighed_lot) * a.allocated_batches::DOUBLE AS hours,
       e.mach_su * a.allocated_batches::DOUBLE AS erp_hours,
       (f.fixed_hours + f.variable_hours * f.weighed_lot) * a.allocated_batches::DOUBLE
         / nullif(c.hours_per_year, 0) * 100.0 AS occupancy_pct,
       e.mach_su * a.allocated_batches::DOUBLE / nullif(c.hours_per_year, 0) * 100.0 AS erp_occupancy_pct
FROM allocate_batches a
LEFT JOIN (SELECT DISTINCT name AS label, fixed_hours, variable_hours, weighed_lot FROM capacity_sheets WHERE sheet = 'routing') f ON f.label = a.label
LEFT JOIN packed_good_setups e ON e.material = upper(regexp_replace(a.material, '\s+', '', 'g'))
LEFT JOIN (SELECT DISTINCT name AS booth, hours_per_year FROM capacity_sheets WHERE sheet = 'booth') c ON c.booth = a.booth
