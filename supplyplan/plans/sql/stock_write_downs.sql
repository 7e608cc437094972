SELECT 'DISTRESSED' AS inventory_type, material, batch, NULL::VARCHAR AS profit_centre, NULL::VARCHAR AS group_code,
       NULL::VARCHAR AS item_type, 0::DECIMAL(18,4) AS quantity, (-sum(amount))::DECIMAL(38,4) AS value
FROM finance_adjustments WHERE kind = 'DISTRESSED' AND material IS NOT NULL AND batch IS NOT NULL
GROUP BY material, batch
UNION ALL
SELECT 'PROVISION', NULL, NULL, profit_centre, group_code, item_type, 0::DECIMAL(18,4), (-amount)::DECIMAL(38,4)
FROM finance_adjustments WHERE kind = 'PROVISION'
