-- uses: cluster_projection
SELECT *,
  coalesce(round_even(projected::DOUBLE / nullif(window_demand / 8.0, 0) * 100, 0) / 100, 0.0) + 0.0 AS moh_fixed,
  coalesce(round_even(projected::DOUBLE / nullif(rolling_demand / 12.0, 0) * 100, 0) / 100, 0.0) + 0.0 AS moh_rolling
FROM (
  SELECT *,
    (sum(CASE WHEN year_week >= (isoyear(DATE '2026-01-05') * 100 + week(DATE '2026-01-05'))
               AND year_week < (isoyear(DATE '2026-01-05' + INTERVAL 245 DAY) * 100 + week(DATE '2026-01-05' + INTERVAL 245 DAY))
              THEN abs(demand) END) OVER (PARTITION BY material))::DOUBLE AS window_demand,
    (sum(abs(demand)) OVER (PARTITION BY material ORDER BY year_week, uom NULLS FIRST, item_type NULLS FIRST,
        profit_centre NULLS FIRST, group_code NULLS FIRST, description NULLS FIRST
        ROWS BETWEEN CURRENT ROW AND 51 FOLLOWING))::DOUBLE AS rolling_demand
  FROM cluster_projection
) t
