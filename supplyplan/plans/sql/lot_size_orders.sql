-- uses: top_level_volumes
-- Orders: bulk (H) keys in tenths rounded up after snapping, others half to even; no lot size gives null.
SELECT plan_kind, material, volume, lot_size, orders, lot_size::DOUBLE * orders AS lot_sized_volume
FROM (
  SELECT *,
    CASE WHEN lot_size IS NULL OR lot_size = 0 THEN NULL
         WHEN material LIKE 'H%' THEN ceil(round_even(volume::DOUBLE / lot_size::DOUBLE * 10.0 * 1e6, 0) / 1e6) / 10.0
         ELSE round_even(volume::DOUBLE / lot_size::DOUBLE, 0) END AS orders
  FROM top_level_volumes
) t
