-- uses: consolidated_rows
-- floor(k) rows of lot_sized_volume / k plus one remainder row for the snapped fraction of k, for k > 0.
SELECT material, description, explode, s::INTEGER AS seq, lot_size,
       CASE WHEN s <= whole THEN q ELSE q * frac END AS order_qty
FROM (SELECT material, description, explode, lot_size::DOUBLE AS lot_size, floor(orders)::INTEGER AS whole,
             round_even((orders - floor(orders)) * 1e6, 0) / 1e6 AS frac, lot_sized_volume / orders AS q
      FROM consolidated_rows WHERE NOT is_leaf AND orders > 0) t,
     LATERAL (SELECT unnest(range(1, whole + CASE WHEN frac > 0 THEN 1 ELSE 0 END + 1)) AS s) g
