-- uses: labelled_model
-- Weighing hours per batch line: the label's steps, blanks filled with the column means over all labels, times batches.
SELECT m.year, m.scenario, m.profit_centre, m.material, m.label, m.batches,
       w.run1_dfb * m.batches::DOUBLE AS hours_run1_dfb,
       w.run1_sol * m.batches::DOUBLE AS hours_run1_sol,
       w.run1_iso * m.batches::DOUBLE AS hours_run1_iso,
       w.run2_dfb * m.batches::DOUBLE AS hours_run2_dfb,
       w.run2_sol * m.batches::DOUBLE AS hours_run2_sol,
       w.run2_iso * m.batches::DOUBLE AS hours_run2_iso,
       w.run2_form * m.batches::DOUBLE AS hours_run2_form,
       w.weighing_hours * m.batches::DOUBLE AS hours_weighing
FROM labelled_model m
LEFT JOIN (SELECT name AS label,
                  coalesce(run1_dfb, avg(run1_dfb) OVER ()) AS run1_dfb,
                  coalesce(run1_sol, avg(run1_sol) OVER ()) AS run1_sol,
                  coalesce(run1_iso, avg(run1_iso) OVER ()) AS run1_iso,
                  coalesce(run2_dfb, avg(run2_dfb) OVER ()) AS run2_dfb,
                  coalesce(run2_sol, avg(run2_sol) OVER ()) AS run2_sol,
                  coalesce(run2_iso, avg(run2_iso) OVER ()) AS run2_iso,
                  coalesce(run2_form, avg(run2_form) OVER ()) AS run2_form,
                  coalesce(weighing_hours, avg(weighing_hours) OVER ()) AS weighing_hours
           FROM (SELECT DISTINCT * FROM capacity_sheets WHERE sheet = 'routing') s) w ON w.label = m.label
