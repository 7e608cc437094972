-- uses: covered_clusters
SELECT material, year_week, description, item_type, profit_centre, group_code, uom, quantity, projected, value,
       pallets_median, moh_fixed, moh_rolling
FROM covered_clusters
