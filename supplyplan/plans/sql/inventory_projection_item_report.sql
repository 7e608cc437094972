-- uses: item_rows
SELECT material, year_week, description, item_type, profit_centre, group_code, stock, demand, receipts, quantity,
       projected, pallets_max, pallets_median, value
FROM item_rows
