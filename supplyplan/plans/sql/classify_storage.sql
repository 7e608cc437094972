-- Storage class of every pallet line: the area of its zone, or of its location where it has no zone.
SELECT source_file, reporting_date, warehouse, item, work_zone, location, licence_no,
       CASE
         WHEN starts_with(work_zone, 'HB') AND ends_with(work_zone, 'C') THEN 'High bay cold'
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
         ELSE 'Other'
       END AS storage_class
FROM pallet_snapshots
