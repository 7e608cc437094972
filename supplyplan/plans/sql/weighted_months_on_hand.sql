-- uses: covered_clusters
SELECT profit_centre, item_type, year_week,
  coalesce(round_even(wf / nullif(value::DOUBLE, 0) * 100, 0) / 100, 0.0) + 0.0 AS moh_fixed,
  coalesce(round_even(wr / nullif(value::DOUBLE, 0) * 100, 0) / 100, 0.0) + 0.0 AS moh_rolling,
  pallets_median, value
FROM (
  SELECT profit_centre, item_type, year_week, sum(moh_fixed * value) AS wf, sum(moh_rolling * value) AS wr,
         sum(value)::BIGINT AS value, sum(pallets_median) AS pallets_median
  FROM covered_clusters GROUP BY profit_centre, item_type, year_week
) t
