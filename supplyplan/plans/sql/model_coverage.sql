-- uses: labelled_model, booth_occupancy
-- Row and batch totals per stage (volume lines, labelled lines, routed booth lines) and the products missing a label
-- or a routing.
SELECT stage, NULL::VARCHAR AS product, NULL::VARCHAR AS material, NULL::VARCHAR AS reason, count(*) AS rows,
       sum(batches) AS batches
FROM (SELECT 'volumes' AS stage, batches FROM labelled_model
      UNION ALL SELECT 'labelled', batches FROM labelled_model WHERE label IS NOT NULL
      UNION ALL SELECT 'routed', allocated_batches FROM booth_occupancy WHERE fixed_hours IS NOT NULL) s
GROUP BY stage
UNION ALL
SELECT DISTINCT 'missing', product, material, reason, NULL::BIGINT, NULL::BIGINT
FROM (SELECT profit_centre AS product, material, 'no_label' AS reason FROM labelled_model WHERE label IS NULL
      UNION ALL
      SELECT profit_centre, material, 'no_routing' FROM booth_occupancy WHERE label IS NOT NULL AND fixed_hours IS NULL) m
