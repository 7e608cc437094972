-- uses: valuation_ledger
SELECT inventory_type, material, batch, period_key, fiscal_year, quarter, group_code, item_type, quantity,
       value::DECIMAL(38,4) AS value
FROM valuation_ledger
