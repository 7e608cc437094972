-- uses: item_types
SELECT m.material, m.description, m.base_uom, m.unit_price, m.max_per_pallet, m.median_per_pallet, m.cluster_key,
       t.item_type, t.group_name AS profit_centre, t.group_code
FROM materials m LEFT JOIN item_types t ON m.material = t.material
