-- uses: densify_weeks, projection_attributes, fiscal_weeks
SELECT d.material, d.year_week, f.fiscal_year, f.fiscal_period, a.description, a.base_uom, a.item_type,
       a.profit_centre, a.group_code, a.cluster_key, a.unit_price, a.max_per_pallet, a.median_per_pallet,
       d.stock, d.demand, d.receipts, d.quantity
FROM densify_weeks d
LEFT JOIN projection_attributes a ON d.material = a.material
LEFT JOIN fiscal_weeks f ON d.year_week = f.year_week
WHERE a.item_type IS NULL OR a.item_type <> 'EXCLUDED'
