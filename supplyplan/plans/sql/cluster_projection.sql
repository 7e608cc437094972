-- uses: item_rows
SELECT material, year_week, uom, description, item_type, profit_centre, group_code, stock, demand, receipts, quantity,
  (sum(quantity) OVER (PARTITION BY material ORDER BY year_week, uom NULLS FIRST, item_type NULLS FIRST,
       profit_centre NULLS FIRST, group_code NULLS FIRST, description NULLS FIRST
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DECIMAL(38,4) AS projected,
  pallets_median, value
FROM (
  SELECT coalesce(cluster_key, material) AS material, year_week, fiscal_year, fiscal_period, base_uom AS uom,
         CASE WHEN cluster_key IS NOT NULL THEN cluster_key ELSE description END AS description,
         item_type, profit_centre, group_code,
         sum(stock)::DECIMAL(38,4) AS stock, sum(demand)::DECIMAL(38,4) AS demand,
         sum(receipts)::DECIMAL(38,4) AS receipts, sum(quantity)::DECIMAL(38,4) AS quantity,
         sum(pallets_median) AS pallets_median, sum(value)::BIGINT AS value
  FROM item_rows
  GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9
) g
