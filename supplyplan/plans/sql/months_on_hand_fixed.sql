-- uses: covered_clusters
SELECT material, year_week, uom, description, item_type, profit_centre, group_code, window_demand, moh_fixed
FROM covered_clusters
