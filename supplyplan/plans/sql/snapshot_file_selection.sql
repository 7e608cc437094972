-- uses: snapshot_file_days
-- Monday files of 2025 (nothing processed yet).
SELECT source_file, reporting_day, file_created FROM snapshot_file_days
WHERE year(reporting_day) = 2025 AND isodow(reporting_day) = 1
