-- uses: booth_occupancy
-- The formulation model: allocated batch lines with hours and occupancy.
SELECT year, scenario, profit_centre, material, line, label, booth, pct, batches, allocated_batches, volume_k,
       volume_up, hours, erp_hours, occupancy_pct, erp_occupancy_pct
FROM booth_occupancy
