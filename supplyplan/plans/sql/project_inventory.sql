-- uses: item_rows
SELECT material, year_week, quantity, projected, pallets_max, pallets_median, value FROM item_rows
