-- Distinct pallets and quantity per packed or bulk item, batch, file, day, warehouse, zone and location, with master data.
SELECT c.item, c.batch, c.source_file, c.reporting_day, c.warehouse, c.work_zone, c.zone_class, c.location, c.pallets,
       c.quantity, m.description, m.base_uom, m.storage_conditions, m.storage_conditions_desc, o.batch_start
FROM (
  SELECT source_file, reporting_day, item, batch, warehouse, work_zone, zone_class, location,
         count(DISTINCT licence_no) AS pallets, sum(quantity) AS quantity
  FROM (
    SELECT *,
           coalesce(try_strptime(reporting_date, '%d.%m.%Y'), try_strptime(reporting_date, '%d/%m/%Y %H:%M'),
                    try_strptime(reporting_date, '%d-%m-%Y'))::DATE AS reporting_day,
           CASE WHEN starts_with(work_zone, 'HB') AND ends_with(work_zone, 'C') THEN 'High bay cold'
                WHEN starts_with(work_zone, 'EX') AND ends_with(work_zone, 'C') THEN 'External cold'
                WHEN starts_with(coalesce(work_zone, location), 'HB') THEN 'High bay'
                WHEN starts_with(coalesce(work_zone, location), 'EX') THEN 'External'
                WHEN starts_with(coalesce(work_zone, location), 'FR') THEN 'Freezer'
                WHEN starts_with(coalesce(work_zone, location), 'ME') THEN 'Mezzanine'
                WHEN starts_with(coalesce(work_zone, location), 'PI') THEN 'Picking'
                WHEN starts_with(coalesce(work_zone, location), 'QU') THEN 'Quarantine'
                WHEN starts_with(coalesce(work_zone, location), 'RC') THEN 'Dock'
                WHEN starts_with(coalesce(work_zone, location), 'SH') THEN 'Dock'
                WHEN starts_with(coalesce(work_zone, location), 'CO') THEN 'Container'
                ELSE 'Other' END AS zone_class
    FROM (SELECT DISTINCT *
          FROM pallet_snapshots WHERE starts_with(item, 'H') OR starts_with(item, 'F')) d
  ) l
  LEFT JOIN (SELECT licence_no, max(batch) AS batch FROM pallet_batches GROUP BY licence_no) b USING (licence_no)
  GROUP BY ALL
) c
JOIN materials m ON m.material = c.item AND m.description IS NOT NULL
LEFT JOIN (SELECT material, batch, min(actual_start) AS batch_start FROM production_orders WHERE batch IS NOT NULL
           GROUP BY material, batch) o ON o.material = c.item AND o.batch = c.batch
