-- uses: covered_clusters
SELECT material, year_week, uom, description, item_type, profit_centre, group_code, rolling_demand, moh_rolling
FROM covered_clusters
