-- uses: weighted_months_on_hand
SELECT profit_centre, item_type, year_week, moh_fixed, moh_rolling, pallets_median, value FROM weighted_months_on_hand
