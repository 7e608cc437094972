-- uses: enrich_projection
SELECT *,
  coalesce(projected::DOUBLE / nullif(max_per_pallet, 0), 0.0) + 0.0 AS pallets_max,
  coalesce(projected::DOUBLE / nullif(median_per_pallet, 0), 0.0) + 0.0 AS pallets_median,
  coalesce(ceil(round_even(projected::DOUBLE * unit_price::DOUBLE * 1e6, 0) / 1e6)::BIGINT, 0) AS value
FROM (
  SELECT material, year_week, fiscal_year, fiscal_period, description, base_uom, item_type, profit_centre, group_code,
         cluster_key, unit_price, max_per_pallet, median_per_pallet,
         coalesce(stock, 0)::DECIMAL(38,4) AS stock, coalesce(demand, 0)::DECIMAL(38,4) AS demand,
         coalesce(receipts, 0)::DECIMAL(38,4) AS receipts, coalesce(quantity, 0)::DECIMAL(38,4) AS quantity,
         (sum(coalesce(quantity, 0)) OVER (PARTITION BY material ORDER BY year_week
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DECIMAL(38,4) AS projected
  FROM enrich_projection
) t
