-- uses: item_types
SELECT material, item_type FROM item_types
