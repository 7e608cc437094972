-- uses: batches_from_volume
-- Batch lines with the formulation label of their packed good (null when it has none).
SELECT b.year, b.scenario, b.profit_centre, b.material, b.line, b.volume_k, b.lot_size, b.yield_pct, b.batches,
       l.label
FROM batches_from_volume b
LEFT JOIN (SELECT item, min(label) AS label FROM (SELECT name AS item, label FROM capacity_sheets WHERE sheet = 'label') s GROUP BY item) l ON b.material = l.item
