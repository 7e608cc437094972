-- uses: occupancy_summary
-- Wide chart table of booth occupancy: a row per scenario, booth and year (the all-years total row included), a
-- zero-filled column per label in label order, and the row total.
SELECT *, list_reduce([*COLUMNS(* EXCLUDE (scenario, booth, year))], lambda a, b: a + b) AS total
FROM (SELECT scenario, booth, year, coalesce(COLUMNS(* EXCLUDE (scenario, booth, year)), 0.0::DOUBLE)
      FROM (PIVOT (SELECT scenario, booth, year, label, occupancy_pct FROM occupancy_summary WHERE label IS NOT NULL)
            ON label USING sum(occupancy_pct) GROUP BY scenario, booth, year) p) f
