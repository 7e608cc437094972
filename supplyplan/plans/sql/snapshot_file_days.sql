-- Reporting day (read day-first) and creation time of each delivered file: those most of its rows give, the earliest of equals.
SELECT source_file, reporting_day, file_created
FROM (
  SELECT source_file, first(day ORDER BY n DESC, day) FILTER (WHERE day IS NOT NULL) AS reporting_day
  FROM (SELECT source_file, count(*) AS n,
               CAST(coalesce(try_strptime(reporting_date, '%d.%m.%Y'), try_strptime(reporting_date, '%d/%m/%Y %H:%M'),
                             try_strptime(reporting_date, '%d-%m-%Y')) AS DATE) AS day
        FROM pallet_snapshots GROUP BY source_file, day) d
  GROUP BY source_file
) days
JOIN (
  SELECT source_file, first(file_created ORDER BY n DESC, file_created) FILTER (WHERE file_created IS NOT NULL) AS file_created
  FROM (SELECT source_file, file_created, count(*) AS n FROM pallet_snapshots GROUP BY source_file, file_created) c
  GROUP BY source_file
) created USING (source_file)
