-- uses: booth_occupancy
-- Chart tables: occupancy, batches and volume per scenario, booth, year and label with year, label and grand totals
-- per scenario and booth, labels ranked by total occupancy, and the capacity lines.
SELECT g.scenario, g.booth, g.label, g.year, g.occupancy_pct, g.batches, g.volume, r.label_rank,
       70.0::DOUBLE AS capacity_line_70, 60.0::DOUBLE AS capacity_line_60, 50.0::DOUBLE AS capacity_line_50
FROM (SELECT scenario, booth, year, label, sum(occupancy_pct) AS occupancy_pct, sum(allocated_batches) AS batches,
             sum(volume_up) AS volume, grouping(year) AS all_years, grouping(label) AS all_labels
      FROM booth_occupancy WHERE booth IS NOT NULL
      GROUP BY GROUPING SETS ((scenario, booth, year, label), (scenario, booth, year), (scenario, booth, label),
                              (scenario, booth))) g
LEFT JOIN (SELECT scenario, booth, label,
                  row_number() OVER (PARTITION BY scenario, booth ORDER BY occupancy_pct DESC NULLS LAST, label)
                    AS label_rank
           FROM (SELECT scenario, booth, label, sum(occupancy_pct) AS occupancy_pct
                 FROM booth_occupancy WHERE booth IS NOT NULL
                 GROUP BY scenario, booth, label) t) r
  ON r.scenario IS NOT DISTINCT FROM g.scenario AND r.booth = g.booth AND r.label = g.label
