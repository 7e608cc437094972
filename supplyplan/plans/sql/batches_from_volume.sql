-- Long-range lines of 2026 on with lot size above 100; batches rounded away from zero after snapping.
SELECT year, scenario, profit_centre, material, line, volume_k, lot_size, yield_pct,
       (sign(x) * ceil(abs(x)))::BIGINT AS batches
FROM (
  SELECT *, round_even((volume_k / lot_size::DOUBLE * 1000.0 / nullif(yield_pct, 0) * 100.0) * 1e6, 0) / 1e6 AS x
  FROM (SELECT year, scenario, profit_centre, material, line, round_even(volume, 1)::DOUBLE AS volume_k, lot_size,
               yield_pct
        FROM volume_plans WHERE plan_kind = 'long_range' AND year >= 2026 AND lot_size > 100) l
) t
WHERE x IS NOT NULL
